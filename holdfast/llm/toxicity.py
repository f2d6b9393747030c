"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., "Bag of Tricks", 2016).

Each word's character n-grams are hashed to embeddings. A text is represented by its mean embedding,
which a jointly trained softmax layer maps to a probability. A misspelled insult shares most of its
n-grams with the known spelling, so it receives a similar score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.llm import packed
from holdfast.llm.documents import SampleLimits, apply_text_udf

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 20

DEFAULT_SAMPLE = SampleLimits(max_rows=10_000, max_bytes=16 * 2**20)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_ngrams(
    code_points: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the buckets and offsets of n-grams starting before ``limit``."""
    hashes = code_points * _HASH_MULTIPLIER
    within_word = np.ones(len(code_points), bool)
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        within_word = within_word[:-1] & (
            (code_points[length - 2 : -1] != ord(" ")) | (length == 2)
        )
        if length in NGRAM_LENGTHS:
            offsets = np.flatnonzero(within_word[:limit])
            yield (hashes[offsets] >> (32 - BUCKET_BITS)).astype(np.intp), offsets


def hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket and text index of every n-gram.

    Words are lower-cased and padded with spaces, so n-grams also capture word boundaries.
    Long texts are processed in chunks, with each n-gram emitted exactly once.
    """
    packed_texts = packed.pack(pc.utf8_lower(texts))
    normalised = np.where(
        packed.is_word_byte(packed_texts.data), packed_texts.data, np.uint8(ord(" "))
    )
    code_points = np.frombuffer(
        (" " + normalised.tobytes().decode()).encode("utf-32-le"), "<u4"
    )
    continuation_offsets = np.flatnonzero(packed.between(normalised, "\x80", "\xbf"))
    bounds = packed_texts.bounds - np.searchsorted(
        continuation_offsets, packed_texts.bounds
    )
    for start, end in packed.chunk_ranges(bounds):
        for buckets, offsets in _hash_ngrams(
            code_points[start : end + max(NGRAM_LENGTHS)], end - start
        ):
            yield buckets, packed.segment_ids(np.searchsorted(offsets, bounds - start))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class SubwordModel(NamedTuple):
    """The ``embeddings`` of the selected ``buckets`` (all others are zero) and a softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        bucket_to_row = np.full(2**BUCKET_BITS, -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        logit_sums = np.zeros((len(texts), 2))
        ngram_counts = np.zeros((len(texts), 1))
        # The layer is linear, so it can be applied to the embeddings before they are averaged.
        logits = (self.embeddings @ self.weights).T
        for buckets, text_ids in hash_subwords(texts):
            rows = bucket_to_row[buckets]
            known = np.flatnonzero(rows >= 0)
            for label in (0, 1):
                logit_sums[:, label] += np.bincount(
                    text_ids[known], logits[label][rows[known]], len(ngram_counts)
                )
            ngram_counts[:, 0] += np.bincount(text_ids, minlength=len(ngram_counts))
        return _softmax(logit_sums / np.maximum(ngram_counts, 1) + self.bias)[:, 1]


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    A bucket gets an embedding only if its G-test statistic against the label is at least
    ``min_evidence`` (p < 0.001 by default). This prevents overfitting on rare n-grams.
    """

    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.05
    weight_decay: float = 0.1
    min_evidence: float = 10.83
    seed: int = 0


class _NgramBag(NamedTuple):
    """A text's distinct hash buckets and the percentage of its n-grams in each."""

    buckets: np.ndarray
    percent: np.ndarray


def _iter_ngram_bags(texts: pa.Array) -> Iterator[_NgramBag]:
    for batch in packed.slice_by_bytes(texts):
        keys = [
            text_ids << BUCKET_BITS | buckets
            for buckets, text_ids in hash_subwords(texts[batch])
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = np.searchsorted(
            keys >> BUCKET_BITS, np.arange(1, batch.stop - batch.start)
        )
        buckets = (keys % 2**BUCKET_BITS).astype(np.int32)
        for bag_buckets, bag_counts in zip(
            np.split(buckets, offsets), np.split(counts, offsets), strict=True
        ):
            yield _NgramBag(
                bag_buckets,
                (100 * bag_counts / max(bag_counts.sum(), 1)).astype(np.float32),
            )


def _select_informative_buckets(
    bags: list[_NgramBag], labels: np.ndarray, min_g_statistic: float
) -> np.ndarray:
    observed = np.zeros((2, 2**BUCKET_BITS), np.float32)
    for bag, label in zip(bags, labels, strict=True):
        observed[label, bag.buckets] += 1
    candidates = np.flatnonzero(observed.sum(axis=0) > 1)
    label_proportions = observed.sum(axis=1, keepdims=True) / max(observed.sum(), 1)
    observed = observed[:, candidates]
    expected = label_proportions * observed.sum(axis=0)
    ratio = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    return candidates[2 * (observed * np.log(ratio)).sum(axis=0) >= min_g_statistic]


def fit_subword_model(
    texts: pa.Array, labels: np.ndarray, settings: Training = Training()
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with full-batch Adam on cross-entropy loss."""
    bags, n_texts = list(_iter_ngram_bags(texts)), len(labels)
    buckets = _select_informative_buckets(bags, labels, settings.min_evidence)
    embeddings = np.zeros((len(buckets), settings.dimensions))
    weights = np.random.default_rng(settings.seed).normal(
        0, 0.3, (settings.dimensions, 2)
    )
    bias = np.log(np.bincount(labels, minlength=2) + np.array([1, 0.1]))
    if not len(buckets):
        return SubwordModel(buckets, embeddings, weights, bias)

    is_selected = np.zeros(2**BUCKET_BITS, bool)
    is_selected[buckets] = True
    bags = [
        _NgramBag(*(field[is_selected[bag.buckets]] for field in bag)) for bag in bags
    ]
    text_ids = np.repeat(np.arange(n_texts), [len(bag.buckets) for bag in bags])
    rows = np.searchsorted(buckets, np.concatenate([bag.buckets for bag in bags]))
    percent = np.concatenate([bag.percent for bag in bags])

    def compute_gradients() -> tuple[np.ndarray, ...]:
        logit_sums = [
            np.bincount(text_ids, percent * logit[rows], n_texts)
            for logit in (embeddings @ weights).T
        ]
        errors = _softmax(np.column_stack(logit_sums) + bias) - np.eye(2)[labels]
        logit_grads = np.column_stack(
            [np.bincount(rows, percent * error[text_ids]) for error in errors.T]
        )
        return (
            logit_grads @ weights.T + settings.weight_decay * embeddings,
            embeddings.T @ logit_grads + settings.weight_decay * weights,
            errors.sum(axis=0),
        )

    parameters = embeddings, weights, bias
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, settings.steps + 1):
        step_size = settings.learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for parameter, (exp_avg, exp_avg_sq), grad in zip(
            parameters, moments, compute_gradients(), strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-9)
    return SubwordModel(buckets, 100 * embeddings, weights, bias)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = DEFAULT_SAMPLE,
    settings: Training = Training(),
) -> SubwordModel:
    """Fit a model to ``labels.toxic`` on a ``sample`` of the labelled documents.

    Null labels are ignored. With a single class or no labels, the model predicts a constant
    score, which is low unless the only class is toxic.
    """
    table = sample.draw(docs, labels, "toxic").toArrow().sort_by("digest")
    return fit_subword_model(
        table["text"].combine_chunks(), table["label"].to_numpy(), settings
    )


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a ``score`` column with the probability that the text is toxic.

    Reads only the text column and requires no shuffle. Null, empty or wordless texts get the
    bias-only score. All rows are preserved, including duplicates, and empty input gives empty
    output. Other columns pass through unchanged, except that an existing ``score`` is overwritten.
    """
    return docs.withColumn(
        "score", apply_text_udf(lambda texts: pa.array(model.scores(texts)), "double")
    )
