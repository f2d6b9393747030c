"""A strict fallback parser for JSON that exceeds the depth or length limits of Spark's parser."""

import json
import re
import sys
from itertools import chain

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.types import VariantVal

# Pickle this module by value so that executors do not need holdfast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKENS = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL)
_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _parse_number(text: str) -> int | float:
    """Parse a 64-bit integer; return the placeholder 0.5 for any other number."""
    is_integer = len(text) <= 20 and text.lstrip("-").isdigit()
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else 0.5


def _load_json(text: str):
    return json.loads(
        text,
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=_reject_constant,
    )


def outline(text: str, depth: int):
    """Parse JSON, validating and then emptying arrays and objects nested deeper than ``depth``.

    Each one is parsed at its closing bracket, so arbitrarily deep nesting needs no recursion.
    """
    stack = [[]]
    for token in _TOKENS.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > depth + 1:
            nested = "".join(stack.pop())
            _load_json(nested)
            stack[-1].append(nested[0] + nested[-1])
    return _load_json("".join(chain.from_iterable(stack)))


def outlines_as_variants(texts: pd.Series) -> pd.Series:
    """Parse the top two levels of each JSON string as a variant; null if null or malformed."""

    def parse_variant(text: str) -> VariantVal | None:
        try:
            truncated_json = json.dumps(outline(text, depth=2), ensure_ascii=False)
        except (ValueError, RecursionError):
            return None
        return VariantVal.parseJson(_SURROGATE.sub("?", truncated_json))

    return texts.map(parse_variant, na_action="ignore")
