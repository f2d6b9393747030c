"""Detect benchmark contamination in documents, allowing for word substitutions.

Matching uses spaced seeds: hashes of the words at the 1 positions of a mask, ignoring the 0
positions. Benchmark and corpus seeds are joined, then each hit is verified against its context.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import packed
from holdfast.llm.documents import join_annotations, let, row_key, valid_utf8_text
from holdfast.llm.joins import BloomFilter, split_by_keys
from holdfast.operators.skew import lookup_join
from holdfast.sources.scratch import materialize

_SEEDS_PER_BATCH = 2**16

# Scripts written without spaces (including their punctuation), and full-width Latin forms.
_UNSPACED = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff"  # Thai, Lao, Tibetan, Burmese and Khmer
    "\u3000-\u312f\u31a0-\u31ff\uff61-\uff9f\U0001b000-\U0001b16f"  # kana and bopomofo
    "\u3400-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]"  # Han and Yi
)
_WIDE = re.compile("[\ufe10-\ufe1f\ufe30-\ufe6f\uff00-\uff60\uffe0-\uffef]")


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: ``window`` consecutive words with at most ``substitutions`` replaced.

    Benchmark items too short for that must match exactly and in full. An item is ignored only if it
    has both fewer than ``min_item_words`` words and fewer than ``min_item_chars`` word characters.
    ``masks`` must guarantee a seed hit for every match of at least ``min_item_words`` words.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    min_item_chars: int = 30

    def __post_init__(self):
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                f"No mask fits into an item of {self.min_item_words} words"
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"The masks would miss a quotation with words {changed} replaced"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [i for i, bit in enumerate(m.strip("0")) if bit == "1"] for m in self.masks
        ]

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(offsets[-1] for offsets in self.offsets)


def _find_words(texts: packed.PackedTexts) -> packed.Spans:
    """Return word spans, where a word is a run of letters and digits.

    In scripts without spaces, each letter and its combining marks form one word.
    """
    data = texts.data
    in_word = packed.is_word_byte(data)
    is_boundary = np.zeros(len(data), bool)
    for width, first, last in ((3, "\xe0", "\xef"), (4, "\xf0", "\xf4")):
        byte_idx = np.flatnonzero(packed.between(data, first, last))[
            :, None
        ] + np.arange(width)
        codes, inverse = np.unique(
            data[byte_idx] @ 256 ** np.arange(width), return_inverse=True
        )
        chars = [code.to_bytes(width, "little").decode() for code in codes.tolist()]
        category = np.array([unicodedata.category(char)[0] for char in chars], "U1")[
            inverse
        ]
        is_unspaced, is_wide = (
            np.array([bool(pattern.match(char)) for char in chars], bool)[inverse]
            for pattern in (_UNSPACED, _WIDE)
        )
        in_word[byte_idx[(is_unspaced | is_wide) & np.isin(category, list("PSZ"))]] = (
            False
        )
        is_boundary[byte_idx[is_unspaced, 0]] = is_boundary[
            byte_idx[is_unspaced, -1] + 1
        ] = True
        is_boundary[byte_idx[category == "M", 0]] = False
    prev_in_word = np.append(False, in_word[:-1])
    starts = np.flatnonzero(in_word & (is_boundary | ~prev_in_word))
    ends = np.flatnonzero(prev_in_word & (is_boundary | ~in_word))
    return packed.Spans(starts, ends, np.searchsorted(starts, texts.bounds))


def _extract_seeds(
    df: DataFrame,
    key: Column,
    config: OverlapConfig,
    short_lengths: Sequence[int],
    seed_filter: Callable | None = None,
) -> DataFrame:
    """Return one row per ``seed`` that passes ``seed_filter``, with its ``position`` and context.

    ``around`` holds the hashes of the lowercased context words, null-padded beyond the ends of the
    text. In addition to the masks, every n-gram with a length in ``short_lengths`` is a seed.
    Without ``seed_filter``, rows are treated as benchmark items: a short item yields a single seed
    covering all its words, or none if it is below ``min_item_chars``.
    """
    context_offsets = np.arange(-config.lead, config.window)
    masks = {length: range(length) for length in short_lengths}
    masks |= dict(enumerate(config.offsets, start=config.min_item_words))

    def is_item_seed(
        texts: packed.PackedTexts, spans: packed.Spans, mask_id: int
    ) -> np.ndarray:
        n_words = np.diff(spans.bounds)
        if mask_id >= config.min_item_words:
            return np.repeat(n_words >= config.min_item_words, n_words)
        char_offsets = packed.bounds_from_counts((texts.data & 0xC0) != 0x80)
        n_chars = packed.segment_sums(
            char_offsets[spans.ends] - char_offsets[spans.starts], spans.bounds
        )
        return np.repeat(
            (n_words == mask_id) & (n_chars >= config.min_item_chars), n_words
        )

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed.split_batches(batches):
            texts = packed.pack(pc.utf8_lower(batch["text"]))
            spans = _find_words(texts)
            hashes = packed.hash_spans(texts.data, spans)
            remaining = packed.remaining_in_segment(spans.bounds)
            for mask_id, offsets in masks.items():
                seeds = packed.window_hashes(hashes, offsets) + np.uint64(mask_id)
                selected = (
                    seed_filter(seeds)
                    if seed_filter
                    else is_item_seed(texts, spans, mask_id)
                )
                seed_positions = np.flatnonzero((remaining > offsets[-1]) & selected)
                for start in range(0, len(seed_positions), _SEEDS_PER_BATCH):
                    positions = seed_positions[start : start + _SEEDS_PER_BATCH]
                    row_idx = np.searchsorted(spans.bounds, positions, side="right") - 1
                    row_start = spans.bounds[row_idx]
                    row_end = spans.bounds[row_idx + 1]
                    word_idx = positions[:, None] + context_offsets
                    out_of_bounds = (word_idx < row_start[:, None]) | (
                        word_idx >= row_end[:, None]
                    )
                    context = hashes.take(word_idx.ravel(), mode="clip").astype(
                        np.int32
                    )
                    yield pa.record_batch(
                        {
                            "key": batch["key"].take(row_idx),
                            "seed": seeds[positions].view(np.int64),
                            "position": positions - row_start,
                            "n_words": row_end - row_start,
                            "around": pa.ListArray.from_arrays(
                                np.arange(len(positions) + 1, dtype=np.int32)
                                * len(context_offsets),
                                pa.array(context, mask=out_of_bounds.ravel()),
                            ),
                        }
                    )

    texts = df.select(key.alias("key"), valid_utf8_text().alias("text"))
    seed_schema = "seed long, position long, n_words long, around array<int>"
    return texts.mapInArrow(
        generate_seeds, f"key {dict(texts.dtypes)['key']}, {seed_schema}"
    )


def _verified_positions(config: OverlapConfig) -> Column:
    """Return document positions of a hit's matching words, in windows that meet the threshold."""
    min_matches = F.least(
        F.lit(config.window - config.substitutions), F.col("item_words")
    )

    def verify_windows(matches: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.lit(config.lead)),
            lambda start: F.filter(
                matches, lambda i: (i >= start) & (i < start + config.window)
            ),
        )
        valid_windows = F.filter(windows, lambda window: F.size(window) >= min_matches)
        return F.transform(
            F.array_distinct(F.flatten(valid_windows)),
            lambda i: F.col("position") + i - config.lead,
        )

    indices = F.sequence(F.lit(0), F.lit(config.lead + config.window - 1))
    return let(
        F.filter(indices, lambda i: F.col("around")[i] == F.col("in_item")[i]),
        verify_windows,
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    filter_bits: int = 20,
) -> DataFrame:
    """Return one row per contaminated document, with its ``key``, matched item and match location.

    A Bloom filter of ``8 * 2 ** filter_bits`` bytes prunes seeds during the corpus scan. The
    default suits benchmarks of up to a million words; larger benchmarks only increase shuffle size.
    Items are deduplicated by seed and context, so shared preambles do not cause join fan-out.
    """
    item_seeds = materialize(
        _extract_seeds(
            benchmark, F.col("item_id"), config, range(1, config.min_item_words)
        )
        .groupBy("seed", F.col("around").alias("in_item"))
        .agg(F.min("key").alias("item_id"), F.min("n_words").alias("item_words"))
    )
    seed_filter = BloomFilter(item_seeds, F.col("seed"), filter_bits).for_arrays()
    short_items = item_seeds.select("item_words").where(
        F.col("item_words") < config.min_item_words
    )
    short_lengths = [length for (length,) in short_items.distinct().collect()]
    doc_seeds = _extract_seeds(docs, row_key(), config, short_lengths, seed_filter)
    hits = lookup_join(doc_seeds, item_seeds, ["seed"], "inner")
    return (
        hits.select(
            "key", "item_id", F.explode(_verified_positions(config)).alias("word")
        )
        .groupBy("key")
        .agg(
            F.min("item_id").alias("item_id"),
            F.count_distinct("word").alias("overlap_words"),
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``contaminated`` and match details, given a ``benchmark`` of ``item_id`` and ``text``.

    ``overlap_words`` is the number of matched words, ``first_word`` and ``last_word`` are the
    zero-based positions of the first and last, and ``item_id`` is the smallest matched item id. The
    last three are null for clean documents. Matching ignores case, punctuation and whitespace.

    Null and empty texts never match. Rows with null or duplicate ids are each evaluated on their
    own text. All rows are preserved, including duplicates, and empty input gives empty output.
    Other columns pass through, including nulls, unless an added column has the same name.

    In scripts without spaces, such as Chinese, Japanese and Thai, each character counts as a word.
    """

    def build_fields(match: Column) -> Column:
        return F.struct(
            match.isNotNull().alias("contaminated"),
            F.coalesce(match["overlap_words"], F.lit(0)).alias("overlap_words"),
            *(
                match[name].alias(name)
                for name in ("item_id", "first_word", "last_word")
            ),
        )

    return join_annotations(
        docs, row_key(), find_benchmark_matches(docs, benchmark, config), build_fields
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that :func:`flag_contamination` would not flag, unchanged."""
    _, clean_docs = split_by_keys(
        docs, row_key(), find_benchmark_matches(docs, benchmark, config).select("key")
    )
    return clean_docs
