"""Task-local operations on word shingle sets: prefix filter signatures and exact comparison.

The signatures follow Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016).
All sets use the same global token order, rarest first. Rare tokens are indexed individually,
frequent ones in pairs and the most frequent in triples, within hash groups that limit the number of
combinations. To share none of the ``k``-combinations of a group with ``n`` tokens, another set must
be missing ``n - k + 1`` of those tokens. The prefix is extended until the sum over all groups
exceeds the number of tokens a similar set can be missing, so two similar sets always share a
signature. All but the smallest sets extend the prefix by a few extra tokens, so that similar sets
must share several signatures, which unrelated sets rarely do.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm import packed

MAX_RARE_FREQUENCY = 64

# Similar sets of at least this size (a power of two) share one more signature per extra token.
EXTRA_PREFIX_MIN_SIZE = 8
EXTRA_PREFIX_TOKENS = 2

# Number of cells per dense matrix slice when comparing two blocks of sets.
_SLICE_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``shingle_words``) and Jaccard similarity threshold (``min_percent``).

    The other settings only affect performance. Frequencies are counted in ``2 ** counter_bits``
    hashed counters. Tokens with a count above ``single_up_to`` are indexed in pairs, and those
    above ``pairs_up_to`` in triples.
    """

    shingle_words: int = 5
    min_percent: int = 80
    counter_bits: int = 24
    single_up_to: int = 8
    pairs_up_to: int = 4096

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and min_percent must be from 1 to 100"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-sizes * self.min_percent // 100)

    @property
    def spare(self) -> int:
        return min(EXTRA_PREFIX_TOKENS, self.least_overlap(EXTRA_PREFIX_MIN_SIZE) - 1)


class Sets(NamedTuple):
    """Sets of distinct 64-bit tokens in one flat array. Set ``i`` starts at ``bounds[i]``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sorted(self) -> "Sets":
        tokens = self.tokens.copy()
        for start, end in pairwise(self.bounds.tolist()):
            tokens[start:end].sort()
        return Sets(tokens, self.bounds)

    def where(self, mask: np.ndarray) -> "Sets":
        return Sets(
            self.tokens[mask.repeat(self.sizes)],
            packed.bounds_from_counts(self.sizes[mask]),
        )

    def part(self, start: int, end: int) -> "Sets":
        bounds = self.bounds[start : end + 1]
        return Sets(self.tokens[bounds[0] : bounds[-1]], bounds - bounds[0])

    def fingerprints(self) -> list[np.ndarray]:
        """Return two 64-bit checksums that together identify each set."""
        hash_arrays = self.tokens, packed.mix64(self.tokens)
        return [
            packed.segment_sums(hashes.view(np.int64), self.bounds)
            for hashes in hash_arrays
        ]


def shingle_sets(strings: pa.Array, width: int) -> Sets:
    """Build each text's set of hashed shingles. A text under ``width`` words is one shingle."""
    texts = packed.pack(pc.ascii_lower(strings))
    spans = packed.find_runs(texts, ~packed.is_space(texts.data))
    word_hashes = packed.hash_spans(texts.data, spans)
    n_words = np.diff(spans.bounds)
    shingles = packed.window_hashes(word_hashes, range(width))
    is_valid = packed.remaining_in_segment(spans.bounds) >= width
    for length in range(1, width):
        starts = spans.bounds[:-1][n_words == length]
        shingles[starts], is_valid[starts] = length, True
        for offset in range(length):
            shingles[starts] = packed.combine_hashes(
                shingles[starts], word_hashes[starts + offset]
            )
    multisets = Sets(
        packed.mix64(shingles[is_valid]),
        packed.bounds_from_counts(is_valid)[spans.bounds],
    ).sorted()
    is_first = packed.run_starts(multisets.tokens)
    is_first[multisets.bounds[:-1][n_words > 0]] = True
    return Sets(
        multisets.tokens[is_first],
        packed.bounds_from_counts(is_first)[multisets.bounds],
    )


def frequency_level(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to one byte on a logarithmic scale."""
    return np.minimum(np.ceil(8 * np.log2(np.maximum(counts, 1))), 255).astype(np.uint8)


class Frequencies(NamedTuple):
    """The frequency level of each counter, and the level thresholds used to classify tokens.

    Tokens up to ``single`` are indexed individually and those up to ``pair`` in pairs. A token up
    to ``scarce`` is rare enough that all sets containing it can be processed in one task.
    """

    levels: np.ndarray
    single: int
    scarce: int
    pair: int

    @classmethod
    def of(cls, levels: np.ndarray, config: SimilarityConfig) -> "Frequencies":
        """Derive the level thresholds from ``config`` and the observed ``levels``.

        Hash collisions inflate the counters as the corpus grows, so ``scarce`` and ``pair`` are
        raised to at least the level of twice the median count.
        """
        limits = frequency_level(
            np.array([config.single_up_to, MAX_RARE_FREQUENCY, config.pairs_up_to])
        )
        return cls(
            levels,
            limits[0],
            *np.maximum(limits[1:], np.median(levels) + 8).astype(int),
        )


def _prefix_combinations(
    sorted_sets: Sets,
    band: np.ndarray,
    frequencies: Frequencies,
    config: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and prefix position of each signature for the size ``band``."""
    min_size = 2**band
    n_extra = np.where(min_size >= EXTRA_PREFIX_MIN_SIZE, config.spare, 0)
    # Aim for about two prefix tokens per group, but cap the groups so every prefix fits in its set.
    target_groups = min_size * (100 - config.min_percent) // 75 + 1
    n_groups = np.minimum(
        target_groups, (config.least_overlap(min_size) - 1 - n_extra) // 3
    )
    # Tiny sets and low thresholds allow too few groups, so index all their tokens individually.
    n_groups[2 * n_groups < target_groups] = 0
    tokens = sorted_sets.tokens
    set_ids = packed.segment_ids(sorted_sets.bounds)
    level = (tokens >> 56).astype(np.uint8)
    _, single_limit, rare_limit, pair_limit = frequencies
    n_extensions = ((level > single_limit).astype(np.int64) + (level > pair_limit)) * (
        n_groups > 0
    )[set_ids]
    group = (tokens.view(np.int64) & 0xFFFFFFFF) * n_groups[set_ids] >> 32
    bucket = (
        packed.bounds_from_counts(n_groups + 1)[set_ids] + group
    ) * 3 + n_extensions

    index = np.arange(len(tokens))
    bucket_order = np.sort(bucket << 32 | index) & 0xFFFFFFFF
    bucket_start = np.maximum.accumulate(
        index * packed.run_starts(bucket[bucket_order])
    )
    ends_combination = np.empty(len(tokens), bool)
    ends_combination[bucket_order] = index - bucket_start >= n_extensions[bucket_order]
    cum_counts = packed.bounds_from_counts(ends_combination)
    prefix_pos = np.maximum(
        cum_counts[:-1] - (cum_counts[sorted_sets.bounds[:-1]] + n_extra)[set_ids], 0
    )
    in_prefix = (
        prefix_pos
        <= (sorted_sets.sizes - config.least_overlap(sorted_sets.sizes))[set_ids]
    )

    # Build each combination backwards from its last token.
    pos = np.flatnonzero((in_prefix & ends_combination)[bucket_order])
    last_idx = bucket_order[pos]
    hashes = tokens[last_idx]
    for step in range(2):
        incomplete = n_extensions[last_idx] > step
        parent, offset = packed.expand_counts(
            np.where(incomplete, pos - bucket_start[pos], 1)
        )
        last_idx = last_idx[parent]
        hashes = hashes[parent]
        pos = bucket_start[pos[parent]] + offset
        hashes = np.where(
            incomplete[parent],
            packed.combine_hashes(hashes, tokens[bucket_order[pos]]),
            hashes,
        )
    return (
        set_ids[last_idx],
        packed.mix64(hashes) << 1 | (level[last_idx] > rare_limit),
        prefix_pos[last_idx],
    )


def compute_signatures(
    sets: Sets, frequencies: Frequencies, config: SimilarityConfig
) -> tuple[Sets, np.ndarray]:
    """Return each set's signatures and the maximum candidate size (reach) for each signature.

    A signature is even if all its tokens are rare. If it is among the first that two sets share,
    they differ in the preceding tokens, apart from the extra prefix tokens. This bounds the size
    of a candidate that can still meet the similarity threshold.

    Both sets in a pair must use the same number of groups, so it is derived from the smaller set's
    size rounded down to a power of two. A set is indexed for every size band a match could use.
    """
    levels = frequencies.levels
    level = levels[sets.tokens.view(np.int64) & (len(levels) - 1)].astype(np.uint64)
    sorted_sets = Sets(level << 56 | sets.tokens >> 8, sets.bounds).sorted()
    sizes = sets.sizes
    max_band, min_band = (
        np.frexp(n)[1].astype(np.int64) - 1
        for n in (sizes, config.least_overlap(sizes))
    )
    band_results = []
    for band_offset in range((max_band - min_band).max() + 1):
        mask = (max_band - band_offset >= min_band) & (sizes > 0)
        bands = max_band[mask] - band_offset
        set_ids, *rest = _prefix_combinations(
            sorted_sets.where(mask), bands, frequencies, config
        )
        band_results.append((np.flatnonzero(mask)[set_ids], *rest))
    set_ids, hashes, prefix_pos = map(np.concatenate, zip(*band_results, strict=True))
    order = np.lexsort((prefix_pos, hashes, set_ids))
    order = order[packed.run_starts(hashes[order]) | packed.run_starts(set_ids[order])]
    size = sizes[set_ids[order]]
    max_sizes = (size - prefix_pos[order]) * (
        100 + config.min_percent
    ) // config.min_percent - size
    return (
        Sets(hashes[order], np.searchsorted(set_ids[order], np.arange(len(sizes) + 1))),
        max_sizes,
    )


def _tile_sides(n: int, n_left: int) -> tuple[slice, slice]:
    """Return a tile's left and right slices. If ``n_left == n``, both cover it (a self-join)."""
    return slice(n_left), slice(n_left % n, n)


def _link_matrix(sets: Sets, n_left: int, min_percent: int) -> np.ndarray:
    """Return the adjacency matrix of similar sets between a tile's left (rows) and right (columns).

    Intersection sizes come from multiplying incidence matrices of the tokens in two or more sets.
    """
    sizes, n = sets.sizes, len(sets.sizes)
    left, right = _tile_sides(n, n_left)
    order = sets.tokens.argsort()
    is_first = packed.run_starts(sets.tokens[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    row = packed.segment_ids(sets.bounds)[order[is_shared]]
    column = np.cumsum(is_first[is_shared]) - 1
    overlap = np.zeros((n_left, n - right.start), np.int64)
    n_columns = np.count_nonzero(is_first & is_shared)
    width = max(_SLICE_CELLS // n, 1)
    for start in range(0, n_columns, width):
        cells = slice(*np.searchsorted(column, [start, start + width]))
        incidence = np.zeros((n, min(width, n_columns - start)), np.float32)
        incidence[row[cells], column[cells] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int32)
    overlap *= 100 + min_percent
    adjacency = overlap >= np.add.outer(
        min_percent * sizes[left], min_percent * sizes[right]
    )
    if n_left == n:
        np.fill_diagonal(adjacency, False)
    return adjacency


def count_linked_copies(
    sets: Sets, n_left: int, min_percent: int, copies: np.ndarray
) -> np.ndarray:
    """For each set, sum ``copies`` over all similar sets on the opposite side of the tile."""
    adjacency, (left, right) = _link_matrix(sets, n_left, min_percent), _tile_sides(
        len(copies), n_left
    )
    match_counts = np.zeros_like(copies)
    match_counts[left], match_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    return match_counts


def find_tile_components(sets: Sets, n_left: int, min_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component of left-right matches."""
    n = len(sets.sizes)
    adjacency, (left, right) = _link_matrix(sets, n_left, min_percent), _tile_sides(
        n, n_left
    )
    root = np.arange(n, dtype=np.int32)
    prev_root = None
    while not np.array_equal(root, prev_root):
        prev_root = root.copy()
        np.minimum.at(
            root, prev_root[left], np.where(adjacency, prev_root[right], n).min(axis=1)
        )
        np.minimum.at(
            root,
            prev_root[right],
            np.where(adjacency, prev_root[left, None], n).min(axis=0),
        )
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
    return root
