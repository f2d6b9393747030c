"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, plus the cost of an escape from each longer context (method C,
with exclusions). Counts are frozen after training, and the predicted language is the one that
encodes the text in the fewest bits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm import packed
from holdfast.llm.documents import apply_text_udf, valid_utf8_text, with_struct_fields
from holdfast.operators.reshape import explode_records
from holdfast.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_ORDER = 6

# Larger than usual, because each distinct context in a batch is looked up only once.
_BATCH_BYTES = 2 * 2**20
_GRAMS_PER_FLUSH = 2**20

# Start-of-text padding byte. It never occurs in valid UTF-8.
_START = 0xFF


def byte_ngrams(texts: packed.PackedTexts, order: int) -> np.ndarray:
    """Pack each byte and its ``order`` preceding bytes into an integer, current byte lowest."""
    data = texts.data
    padded = np.concatenate([np.full(order, _START, np.uint8), data])
    ngrams = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        ngrams[:, lag] = padded[order - lag : len(padded) - lag]
        pad_idx = (texts.bounds[:-1, None] + np.arange(lag)).ravel()
        ngrams[pad_idx[pad_idx < len(data)], lag] = _START
    return ngrams.view("<i8").ravel()


def _iter_ngram_chunks(
    strings: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield :func:`byte_ngrams` in chunks, each with the indices of its text terminators."""
    data, bounds = packed.pack(strings)
    terminators = bounds[1:] - 1
    for start, end in packed.chunk_ranges(bounds):
        ctx_start = max(start - order, 0)
        chunk = packed.PackedTexts(
            data[ctx_start:end], bounds.clip(ctx_start, end) - ctx_start
        )
        chunk_terminators = terminators[(terminators >= start) & (terminators < end)]
        yield byte_ngrams(chunk, order)[start - ctx_start :], chunk_terminators - start


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (256**n - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in the sorted ``keys``, and their indices there."""
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[idx] == queries
    return found, idx[found]


class ContextLevel(NamedTuple):
    """The contexts of one order, with the code lengths in bits of their escapes and n-grams."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray


class ContextTree:
    """A PPM model for one language, built from ``ngrams``, their ``counts`` and their ``orders``.

    Every suffix of each n-gram must also be present. After an escape, bytes observed in a context
    are excluded from the next shorter one; the bits saved are subtracted from the escape cost.

    For a pruned model, ``masses`` holds the total count of each n-gram's context plus the number
    of distinct bytes that followed it. The probability mass of pruned n-grams goes to the escape.
    """

    def __init__(
        self,
        orders: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
        masses: np.ndarray | None = None,
    ):
        self.levels: list[ContextLevel] = []
        self.unseen_bits = np.log2(256 - np.count_nonzero(orders == 0))
        parent_counts = parent_mass = None
        for order in range(orders.max() + 1):
            idx = np.flatnonzero(orders == order)
            idx = idx[ngrams[idx].argsort()]
            keys, n = ngrams[idx], counts[idx]
            contexts, ctx_idx, n_distinct = np.unique(
                keys >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(ctx_idx, n)
            mass = (
                totals + n_distinct
                if masses is None
                else masses[idx][packed.run_starts(ctx_idx)]
            )
            escape_prob = (mass - totals) / mass
            if order:
                parent_level = self.levels[-1]
                suffix_idx = np.searchsorted(
                    parent_level.grams, _last_bytes(keys, order)
                )
                parent_idx = np.searchsorted(
                    parent_level.contexts, _last_bytes(contexts, order - 1)
                )
                excluded = np.bincount(ctx_idx, parent_counts[suffix_idx])
                escape_prob /= 1 - excluded / parent_mass[parent_idx]
            self.levels.append(
                ContextLevel(
                    contexts, -np.log2(escape_prob), keys, np.log2(mass[ctx_idx] / n)
                )
            )
            parent_counts, parent_mass = n, mass

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self.levels))):
            keys = _last_bytes(ngrams[pending], order + 1)
            ngram_found, idx = _search_sorted_keys(level.grams, keys)
            bits[pending[ngram_found]] += level.gram_bits[idx]
            pending = pending[~ngram_found]
            context_found, idx = _search_sorted_keys(
                level.contexts, keys[~ngram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[idx]
        bits[pending] += self.unseen_bits
        return bits


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``n``) of each ``gram`` by ``lang`` and ``order``."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    def iter_chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in packed.split_batches(batches, _BATCH_BYTES):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, terminators in _iter_ngram_chunks(texts, order):
                    ngrams, n = np.unique(
                        np.delete(ngrams, terminators), return_counts=True
                    )
                    yield pa.table(
                        {"lang": pa.repeat(lang, len(n)), "gram": ngrams, "n": n}
                    )

    def count_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk_counts in iter_chunk_counts(batches):
            buffer.append(chunk_counts)
            if sum(map(len, buffer)) > _GRAMS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    suffixes = (
        {"order": k, "gram": F.col("gram") % 256 ** (k + 1)} for k in range(order + 1)
    )
    return (
        docs.select("lang", valid_utf8_text().alias("text"))
        .mapInArrow(count_longest_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", explode_records(suffixes), "n")
        .groupBy("lang", "order", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _keep_top_ngrams(counts: DataFrame, n_nodes: int) -> DataFrame:
    """Keep each language's unigrams and top n-grams, with their unpruned context ``mass``."""
    counts = materialize(counts).withColumns(
        {"grade": F.floor(4 * F.log2("n")), "context": F.shiftright("gram", 8)}
    )
    context_cols = ["lang", "order", "context"]
    masses = counts.groupBy(*context_cols).agg(
        (F.sum("n") + F.count("*")).alias("mass")
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("grade"))
    thresholds = (
        counts.groupBy("lang", "grade")
        .count()
        .withColumn("nodes", F.sum("count").over(frequency_window))
        .where(F.col("nodes") <= n_nodes)
        .groupBy("lang")
        .agg(F.min("grade").alias("lowest"))
    )
    return (
        counts.join(F.broadcast(thresholds), "lang", "left")
        .where((F.col("grade") >= F.col("lowest")) | (F.col("order") == 0))
        .join(masses.hint("merge"), context_cols)
        .select("lang", "order", "gram", "n", "mass")
    )


def train_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int | None = None
) -> dict[str, ContextTree]:
    """Train a PPM model for each non-null ``lang``, using contexts of up to ``order`` bytes.

    By default all n-grams are kept, so code lengths are exact, but the model, which each task
    holds in memory, grows with the number of distinct n-grams. ``max_nodes`` sets a budget split
    equally across languages. A language over budget keeps its most frequent n-grams and all
    unigrams at their unpruned probabilities; pruned n-grams are approximated through an escape.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    labelled = docs.where(F.col("lang").isNotNull())
    n_languages = labelled.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values; at most {MAX_LANGUAGES} can be learned"
        )
    counts = _count_ngrams(labelled, order)
    if max_nodes is not None:
        counts = _keep_top_ngrams(counts, max_nodes // max(n_languages, 1))
    nodes = counts.toArrow()

    def build_tree(lang: str) -> ContextTree:
        lang_nodes = nodes.drop_columns("lang").filter(pc.equal(nodes["lang"], lang))
        return ContextTree(*(column.to_numpy() for column in lang_nodes.columns))

    return {
        lang: build_tree(lang) for lang in sorted(nodes["lang"].unique().to_pylist())
    }


def code_lengths(strings: pa.Array, model: dict[str, ContextTree]) -> np.ndarray:
    """Return code lengths in bits, with one row per language and one column per text."""
    order = max(len(tree.levels) for tree in model.values()) - 1
    lengths = np.zeros((len(model), len(strings)))
    n_completed = 0
    for chunk, terminators in _iter_ngram_chunks(strings, order):
        encoded = pa.array(chunk).dictionary_encode()
        ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        indices[terminators] = len(ngrams)
        starts = np.append(0, terminators[terminators < len(indices) - 1] + 1)
        sort_idx = ngrams.argsort()
        bits = np.zeros(len(ngrams) + 1)
        for row, tree in zip(lengths, model.values(), strict=True):
            bits[sort_idx] = tree.bits(ngrams[sort_idx])
            row[n_completed : n_completed + len(starts)] += np.add.reduceat(
                bits[indices], starts
            )
        n_completed += len(terminators)
    return lengths


def identify_language(docs: DataFrame, model: dict[str, ContextTree]) -> DataFrame:
    """Add ``lang_pred``, its probability among the trained languages as ``score``, and ``bits``.

    Only the text is read. Ties go to the language that sorts first. If the text is null or has no
    letters, or the model is empty, the result is ``und`` with score 0 and null bits.
    All rows are preserved, including duplicates, and empty input gives empty output. Other columns
    pass through unchanged, including nulls, unless an added column has the same name.
    """
    labels = np.array([*model, UNDETERMINED], dtype=object)

    def predict(strings: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(strings, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        scorable = has_letter & bool(model)
        bits = code_lengths(strings, model) if model else np.zeros((1, len(strings)))
        min_bits = bits.min(axis=0)
        predictions = {
            "lang_pred": pa.array(
                labels[np.where(scorable, bits.argmin(axis=0), -1)], pa.string()
            ),
            "score": scorable / np.exp2(min_bits - bits).sum(axis=0),
            "bits": pa.array(min_bits, mask=~scorable),
        }
        return pa.record_batch(predictions).to_struct_array()

    output_schema = "lang_pred string, score double, bits double"
    return with_struct_fields(
        docs, apply_text_udf(predict, output_schema, _BATCH_BYTES)
    )
