"""Detect credentials in text using regex rules and a randomness score.

Two character-level Markov chains, one for random strings and one for ordinary identifiers, are
trained on labelled samples. A long token is reported when it is much more likely under the first
than the second. Both steps use only built-in Spark functions, and scanning needs no shuffle.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import let, text_or_empty


class SecretRule(NamedTuple):
    """A regex rule whose last capture ``group`` is a secret of at least ``min_length``."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretRule("hex", "[0-9a-f]{24,}", 0, 24),
)
RANDOM_TOKEN_RULE = SecretRule("random", "[A-Za-z0-9+/_-]{16,}", 0, 16)

# UUIDs are random, but they are public identifiers rather than secrets.
_UUID = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$"

# Markov chain states. State 0 is the start of a token or any character outside the alphabet.
_CHAR_CLASSES = (" ", ascii_lowercase, ascii_uppercase, digits, "+/", "_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_STATE = [char_class for char_class in _CHAR_CLASSES for _ in char_class]

# Interpolation weight of the character-class estimate in each transition probability.
_SMOOTHING = 0.3


def _transitions(token: Column) -> Column:
    """Encode each transition in a token from state ``a`` to ``b`` as ``a * len(_ALPHABET) + b``."""
    states = F.transform(
        F.split(token, ""), lambda c: F.position(c, F.lit(_ALPHABET[1:]))
    )

    def encode_transitions(state_ids: Column) -> Column:
        return F.transform(
            state_ids,
            lambda b, i: F.coalesce(F.get(state_ids, i - 1), F.lit(0)) * len(_ALPHABET)
            + b,
        )

    return let(states, encode_transitions)


def _log_probabilities(counts: Counter) -> list[float]:
    """Compute the smoothed log2 probability of every transition from state-pair counts."""
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (a, b), n in counts.items():
        state_totals[a] += n
        class_counts[_CHAR_CLASS_BY_STATE[a], _CHAR_CLASS_BY_STATE[b]] += n
        class_totals[_CHAR_CLASS_BY_STATE[a]] += n

    def estimate_probability(a: int, b: int) -> float:
        src = _CHAR_CLASS_BY_STATE[a]
        dst = _CHAR_CLASS_BY_STATE[b]
        class_prob = (
            (class_counts[src, dst] + 1)
            / (class_totals[src] + len(_CHAR_CLASSES))
            / len(dst)
        )
        char_prob = (counts[a, b] + class_prob) / (state_totals[a] + 1)
        return (1 - _SMOOTHING) * char_prob + _SMOOTHING * class_prob

    states = range(len(_ALPHABET))
    return [math.log2(estimate_probability(a, b)) for a in states for b in states]


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log2 likelihood ratios of the random chain to the identifier chain."""

    log_ratios: tuple[float, ...]

    def bits(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token. Positive values suggest it is random."""
        lookup = F.expr(
            f"array({', '.join(f'{ratio!r}D' for ratio in self.log_ratios)})"
        )
        return F.aggregate(
            _transitions(token), F.lit(0.0), lambda acc, i: acc + lookup[i]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains from the ``sample`` and boolean ``is_random`` columns, ignoring nulls.

    Samples are aggregated into two 67 x 67 count matrices regardless of input size. With no
    samples the chains are identical, so no token is classified as random.
    """
    transitions = samples.where(
        F.col("is_random").isNotNull() & (F.col("sample") != "")
    ).select("is_random", F.explode(_transitions(F.col("sample"))).alias("step"))
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, n in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, len(_ALPHABET))] = n
    random_logp = _log_probabilities(counts[True])
    identifier_logp = _log_probabilities(counts[False])
    return RandomnessModel(
        tuple(
            round(a - b, 4) for a, b in zip(random_logp, identifier_logp, strict=True)
        )
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling strides; appending one sum at a time would be quadratic."""
    rounds = F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int"))

    def add_stride(sums: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums, lambda n, i: n + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(rounds, numbers, add_stride)


def find_matches(text: Column, rule: SecretRule) -> Column:
    """Return leftmost non-overlapping matches of ``rule`` as ``start``, ``end`` and ``secret``.

    Spark does not return match offsets, so they are computed from the cumulative lengths of the
    segments that end in each match.
    """

    def build_span(match: Column, end: Column) -> Column:
        secret = F.regexp_extract(match, rule.pattern, rule.group).alias("secret")
        return F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), secret
        )

    def locate_matches(matches: Column) -> Column:
        segments = F.regexp_extract_all(
            text, F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0
        )
        ends = let(
            F.transform(segments, lambda segment: F.length(segment)), _prefix_sums
        )
        spans = F.zip_with(matches, ends, build_span)
        valid_spans = F.filter(
            spans, lambda span: F.length(span["secret"]) >= rule.min_length
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = 12,
    min_bits_per_char: float = 0.5,
) -> DataFrame:
    """Add ``secrets``: an array of ``start``, ``end`` and ``kind``, in code points, end exclusive.

    Matches of ``RULES`` are always reported. An assignment span starts at its keyword, and the
    value to mask starts at ``secret_start``. A token of 16 or more characters is also reported as
    ``random`` if its log-likelihood ratio meets both thresholds. Spans of different kinds may
    overlap and are sorted by start, then by rule order. Null or empty text gives an empty array.
    All rows are preserved, including duplicates, and empty input gives empty output. Other columns
    pass through unchanged, including nulls, unless an output column has the same name.
    """

    def looks_random(span: Column) -> Column:
        token = span["secret"]
        threshold = F.greatest(F.lit(min_bits), min_bits_per_char * F.length(token))
        return (model.bits(token) >= threshold) & ~token.rlike(_UUID)

    def build_finding(rank: int, kind: str, span: Column) -> Column:
        fields = {
            "start": span["start"],
            "rank": rank,
            "end": span["end"],
            "kind": kind,
        }
        fields["secret_start"] = span["end"] - F.length(span["secret"])
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    matches = {rule.kind: find_matches(text_or_empty(), rule) for rule in RULES}
    matches[RANDOM_TOKEN_RULE.kind] = F.filter(
        find_matches(text_or_empty(), RANDOM_TOKEN_RULE), looks_random
    )
    findings = (
        F.transform(matches[kind], partial(build_finding, i, kind))
        for i, kind in enumerate(matches)
    )
    sorted_findings = F.sort_array(F.concat(*findings))
    return docs.withColumn(
        "secrets", F.transform(sorted_findings, lambda span: span.dropFields("rank"))
    )
