"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo an er is on ul".split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Texts that tend to break tokenizers, hashes and offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "one",
    "Two words",
    "nul\x00byte nul\x00 nul",
    "ÉCOLE école İstanbul ß 😀😀 漢字\u00a0no\u2003break\x1c\x85here",
    "a\r\na\r\na\n\na",
    "x" * 3000,
    "la " * 40,
    "12 34 #*$%&|<> 56",
]


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.translate(_LOWER)


def make_df(spark, rows: Iterable[tuple], columns: str = "doc_id text") -> DataFrame:
    """Create a multi-partition DataFrame. Ids and labels are integers; other columns are strings."""
    int_columns = ("doc_id", "item_id", "page_id", "quality", "toxic", "a", "b")
    schema = pa.schema(
        (c, pa.int64() if c in int_columns else pa.string()) for c in columns.split()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name
