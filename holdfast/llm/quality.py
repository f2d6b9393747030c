"""Text quality filtering: two heuristic rules, then gradient-boosted trees on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from holdfast.llm import packed
from holdfast.llm.boosting import BoostingParams, Forest, fit_forest, sigmoid
from holdfast.llm.documents import SampleLimits, apply_text_udf, with_struct_fields

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features as (numerator, denominator, monotonic constraint), where 0 is unconstrained.
# The constraints ensure that more symbols or repetition can never raise a document's score.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_lower", "word_chars", 1),
    ("n_symbols", "word_chars", -1),
    ("n_upper", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)

DEFAULT_SAMPLE = SampleLimits(max_rows=20_000, max_bytes=128 * 2**20)


def _duplicate_masks(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of duplicates within each text: extra copies only, and all occurrences."""
    keys = packed.combine_hashes(hashes, text_ids.astype(np.uint64))
    order = keys.argsort()
    dup_idx = np.flatnonzero(~packed.run_starts(keys[order]))
    return order[dup_idx], order[np.concatenate([dup_idx, dup_idx - 1])]


def _repetition_counts(
    texts: packed.PackedTexts, words: packed.Spans
) -> dict[str, np.ndarray]:
    hashes = packed.hash_spans(texts.data, words)
    text_ids = packed.segment_ids(words.bounds)
    starts = np.flatnonzero(packed.remaining_in_segment(words.bounds) >= REPEAT_WINDOW)
    windows = packed.window_hashes(hashes, range(REPEAT_WINDOW))[starts]
    in_repeat = np.zeros(len(hashes), bool)
    in_repeat[
        starts[_duplicate_masks(windows, text_ids[starts])[1], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[_duplicate_masks(hashes, text_ids)[0]] = False

    line_ends = np.flatnonzero(texts.data == ord("\n"))
    has_words = np.diff(np.searchsorted(words.starts, line_ends), prepend=0) > 0
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])[has_words]
    lines = packed.Spans(
        line_starts, line_ends[has_words], np.searchsorted(line_starts, texts.bounds)
    )
    line_text_ids = packed.segment_ids(lines.bounds)
    dup_lines, _ = _duplicate_masks(packed.hash_spans(texts.data, lines), line_text_ids)
    return {
        "n_repeat_words": packed.segment_sums(in_repeat, words.bounds),
        "n_distinct_words": packed.segment_sums(is_distinct, words.bounds),
        "n_lines": np.diff(lines.bounds),
        "n_dup_lines": np.bincount(line_text_ids[dup_lines], minlength=texts.size),
    }


def text_counts(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the heuristic rules and the model."""
    texts = packed.pack(strings)
    data = texts.data
    words = packed.find_runs(texts, ~packed.is_space(data))
    lengths = words.ends - words.starts

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return packed.segment_sums(mask, texts.bounds)

    n_continuation_bytes = count_per_text(packed.between(data, "\x80", "\xbf"))
    return _repetition_counts(texts, words) | {
        "n_words": np.diff(words.bounds),
        "word_chars": packed.segment_sums(lengths, words.bounds) - n_continuation_bytes,
        "n_short_words": packed.segment_sums(lengths <= 3, words.bounds),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_lower": count_per_text(packed.between(data, "a", "z") | (data >= 0xC3)),
        "n_upper": count_per_text(packed.between(data, "A", "Z")),
        "n_digits": count_per_text(packed.between(data, "0", "9")),
        "n_stops": count_per_text(data == ord(".")),
        "n_exclamations": count_per_text(data == ord("!")),
    }


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = DEFAULT_SAMPLE,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit trees to ``labels.quality`` (1 is good) on a ``sample`` of the labelled documents.

    Features are extracted on the executors. Null labels are ignored. With no labels, the model
    scores every document 0.5, which leaves filtering to the heuristic rules.
    """

    def extract_features(strings: pa.Array) -> pa.Array:
        return pa.array(
            _build_features(text_counts(strings)).tolist(), pa.list_(pa.float64())
        )

    features = apply_text_udf(extract_features, "array<double>").alias("features")
    train_df = sample.draw(docs, labels, "quality").select("digest", "label", features)
    table = train_df.toArrow().sort_by("digest")
    matrix = np.reshape(table["features"].to_pylist(), (-1, len(FEATURES)))
    return fit_forest(
        matrix,
        table["label"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
        boosting,
    )


def _quality_struct(model: Forest, min_score: float) -> Column:
    def score_batch(strings: pa.Array) -> pa.Array:
        counts = text_counts(strings)
        n_words = counts["n_words"]
        score = sigmoid(model.margins(_build_features(counts)))
        repetitive = 100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        failed = (n_words < MIN_WORDS) | repetitive
        result = {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }
        return pa.record_batch(
            {name: counts[name] for name in COUNTS} | result
        ).to_struct_array()

    counts_schema = ", ".join(f"{name} long" for name in COUNTS)
    return apply_text_udf(
        score_batch, f"{counts_schema}, base_failed boolean, kept boolean, score double"
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add the heuristic rule counts, ``base_failed``, the model's ``score`` and ``kept``.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated 5-gram. ``base_failed`` is true if a text has fewer than ten
    words (including null or empty text) or more than 20% of its words are repeated. Other documents
    are kept if they score at least ``min_score``. Each row is scored independently. All rows are
    preserved, including duplicates, and empty input gives empty output. Other columns pass through
    unchanged, including nulls, unless an output column has the same name.
    """
    return with_struct_fields(docs, _quality_struct(model, min_score))


def drop_low_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` marks as ``kept``, without adding columns."""
    return docs.where(_quality_struct(model, min_score)["kept"])
