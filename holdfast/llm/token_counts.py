"""Compute exact token counts with a pretrained tokenizer, without storing the tokens."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import packed
from holdfast.llm.documents import valid_utf8_text, text_or_empty

# Batch sizes in bytes for splitting texts and for each tokenizer call.
SPLIT_BYTES = 8 * 2**20
ENCODE_BYTES = 2**17

# Mixed whitespace and punctuation, used to check whether splitting changes a tokenizer's counts.
_PROBE_TEXT = (
    'One  two, it\'s 3.5\tfour \n\n  é five\r\nsix <s> of the; in: "a/b" the\nend.  '
)


def find_safe_split_points(
    texts: packed.PackedTexts, separators: bytes, punctuation: bytes
) -> np.ndarray:
    """Find ``separators`` after a visible character or ``punctuation`` after an ASCII alphanumeric.

    Tokenizers attach whitespace to the next word and split punctuation from the previous word, so
    no token spans these offsets. Only characters outside the UTF-8 ranges that contain whitespace
    count as visible. The last character of a text is never split off.
    """
    data = texts.data
    is_candidate = np.logical_or.reduce(
        [data == byte for byte in separators + punctuation]
    )
    is_candidate[texts.bounds[1:] - 1] = False
    is_candidate[np.maximum(texts.bounds[1:] - 2, 0)] = False
    offsets = np.flatnonzero(is_candidate)
    prev1, prev2, prev3 = (data.take(offsets - lag, mode="clip") for lag in (1, 2, 3))
    after_word = packed.between(prev1 | 32, "a", "z") | packed.between(prev1, "0", "9")
    after_visible = (
        packed.between(prev1, "!", "~")
        | packed.between(prev2, "\xc3", "\xdf")
        | packed.between(prev3, "\xe4", "\xed")
        | (prev3 == 0xE0)
    )
    return offsets[after_word | (after_visible & packed.is_space(data[offsets]))]


class TokenCounter:
    """Counts tokens with the contents of a ``tokenizers`` .json or SentencePiece .model file."""

    def __init__(self, model: bytes, suffix: str):
        if suffix == ".json":
            from tokenizers import Tokenizer

            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(model)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            self.separators = b" \t\r\n"
            self.marks = b',.;:/"'
            self.implied = 0
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
        else:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=model)
            self.encode = lambda texts: processor.encode(texts, num_threads=1)
            # SentencePiece prepends a space to each input, so drop the space at each split point.
            self.separators = b" "
            self.marks = b""
            self.implied = 1
            added_tokens = []
        probe = pa.array([_PROBE_TEXT, *(f"a {token} b" for token in added_tokens)])
        if not self._survives_cutting(probe):
            self.marks = b""
        self.may_cut = self._survives_cutting(probe)

    def count(self, texts: pa.Array) -> np.ndarray:
        count_fn = self._in_pieces if self.may_cut else self._whole
        return np.concatenate(
            [
                count_fn(texts[chunk])
                for chunk in packed.slice_by_bytes(texts, SPLIT_BYTES)
            ]
        )

    def _survives_cutting(self, texts: pa.Array) -> bool:
        return np.array_equal(self._in_pieces(texts), self._whole(texts))

    def _whole(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for chunk in packed.slice_by_bytes(texts, ENCODE_BYTES):
            counts[chunk] = list(map(len, self.encode(texts[chunk].to_pylist())))
        return counts

    def _in_pieces(self, strings: pa.Array) -> np.ndarray:
        """Split at every safe point and encode each distinct piece once; most are common words."""
        texts = packed.pack(strings)
        splits = find_safe_split_points(texts, self.separators, self.marks)
        terminators = texts.bounds[1:] - 1
        starts = np.sort(np.concatenate([texts.bounds, splits]))
        drop_idx = (
            np.sort(np.concatenate([terminators, splits]))
            if self.implied
            else terminators
        )
        offsets = starts - np.searchsorted(drop_idx, starts)
        buffers = pa.py_buffer(offsets), pa.py_buffer(np.delete(texts.data, drop_idx))
        pieces = pa.LargeStringArray.from_buffers(
            len(starts) - 1, *buffers
        ).dictionary_encode()
        counts = self._whole(pieces.dictionary)[pieces.indices.to_numpy()]
        return packed.segment_sums(counts, np.searchsorted(starts, texts.bounds))


def count_tokens(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` using a tokenizer loaded from a local file.

    Counts match the library's result for the full text, with no tokens added, truncation or
    padding. Special tokens within a text get the library's default handling. Null and empty texts
    have zero tokens. Memory use scales with the longest span without a safe split point rather than
    the longest text. Tokenizers that depend on context across whitespace are detected and given
    unsplit texts instead. All rows are preserved, including duplicates, and empty input gives empty
    output. Other columns pass through unchanged, including nulls, unless an output column has the
    same name.
    """
    path = Path(tokenizer)
    if path.suffix not in (".json", ".model"):
        raise ValueError(
            f"{path} is neither a tokenizers .json nor a SentencePiece .model file"
        )
    model, suffix = path.read_bytes(), path.suffix

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(model, suffix)
        for texts in batches:
            yield pa.array(counter.count(texts))

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": n_tokens.asNondeterministic()(valid_utf8_text()),
        }
    )
