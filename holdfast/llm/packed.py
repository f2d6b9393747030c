"""Vectorised chunking, tokenisation and hashing for a batch of texts inside a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input texts.
BATCH_BYTES = 2**20
_ROW_BYTES = 32
# Additive computations process long texts in chunks of this many items.
STRETCH = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], dtype=np.uint64)


class PackedTexts(NamedTuple):
    """Concatenated UTF-8 texts. Text ``i`` starts at ``bounds[i]`` and is newline-terminated."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


class Spans(NamedTuple):
    """Ordered byte ranges in packed texts. The spans of text ``i`` start at index ``bounds[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_by_weight(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split items into contiguous slices, each totalling at most ``budget`` plus one item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // budget)) + 1
    return [
        slice(a, b)
        for a, b in pairwise([0, *split_points.tolist(), len(sizes)])
        if a < b
    ]


def slice_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split ``texts`` into slices of about ``target_bytes``, regardless of each text's length."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, target_bytes
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], target_bytes)
    )


def pack(texts: pa.Array) -> PackedTexts:
    """Pack a string or binary array into one contiguous buffer. It must not contain nulls."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    _, offsets, data = terminated.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    return PackedTexts(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def bounds_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j < counts[i]``, as two arrays."""
    bounds = bounds_from_counts(counts)
    segment_idx = segment_ids(bounds)
    return segment_idx, np.arange(bounds[-1]) - bounds[segment_idx]


def chunk_ranges(bounds: np.ndarray) -> list[tuple[int, int]]:
    """Return ranges covering all items, splitting only long segments, independently of batching."""
    segment, step = expand_counts(np.maximum(np.diff(bounds) - 1, 0) // STRETCH)
    return list(
        pairwise(
            [0, *(bounds[segment] + STRETCH * (step + 1)).tolist(), int(bounds[-1])]
        )
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), bounds))
    return np.diff(bounds_from_counts(values)[bounds])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first item in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive character range ``low`` to ``high``."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def find_runs(texts: PackedTexts, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes where ``mask`` is true. It must be false at every newline."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Spans(starts, ends, np.searchsorted(starts, texts.bounds))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a byte mask that excludes whitespace, symbols and punctuation in Latin typography."""
    mask = between(data | 32, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    latin_symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    mask[latin_symbols[:, None] + np.arange(2)] = False
    mask[punctuation[:, None] + np.arange(3)] = False
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(content + remaining.astype(np.uint64) * _HASH_MULTIPLIER)

    lengths = spans.ends - spans.starts
    hashes = hash_chunks(spans.starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    idx, step = expand_counts((lengths[long_spans] - 1) // 8)
    span, offset = long_spans[idx], 8 * (step + 1)
    np.add.at(
        hashes, span, hash_chunks(spans.starts[span] + offset, lengths[span] - offset)
    )
    return mix64(hashes)


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend hashes of short sequences by one more hashed item each."""
    return hashes * _HASH_MULTIPLIER + next_hashes


def window_hashes(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at ``offsets`` from each position, ignoring text boundaries."""
    padded = np.concatenate([word_hashes, np.zeros(max(offsets), np.uint64)])
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in offsets:
        hashes = combine_hashes(hashes, padded[offset : offset + len(word_hashes)])
    return hashes


def remaining_in_segment(bounds: np.ndarray) -> np.ndarray:
    """Return the number of items remaining in each item's segment, including the item itself."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
