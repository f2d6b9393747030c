"""Processing long texts in chunks reduces memory usage without changing results."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import packed
from holdfast.llm.language import code_lengths, train_language_model
from holdfast.llm.toxicity import hash_subwords
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text

TEXTS = pa.array([generate_text(random.Random(1), 60), *EDGE_CASE_TEXTS[1:], ""])


def trained(spark):
    rows = [(text, "ab"[n % 2]) for n, text in enumerate(TEXTS.to_pylist())]
    return train_language_model(make_df(spark, rows, "text lang"))


@pytest.fixture(scope="module")
def languages(spark):
    return trained(spark)


@pytest.mark.parametrize("stretch", [1, 3, 7, 100])
def test_subwords_and_code_lengths_are_independent_of_chunk_size(
    languages, monkeypatch, stretch
):
    def count_subwords():
        return Counter(
            pair for batch in hash_subwords(TEXTS) for pair in zip(*batch, strict=True)
        )

    expected_counts = count_subwords()
    expected_lengths = code_lengths(TEXTS, languages)
    monkeypatch.setattr(packed, "STRETCH", stretch)
    assert count_subwords() == expected_counts
    np.testing.assert_allclose(code_lengths(TEXTS, languages), expected_lengths)


def test_training_is_independent_of_chunk_size(spark, languages, monkeypatch):
    monkeypatch.setattr(packed, "STRETCH", 7)
    assert np.array_equal(
        code_lengths(TEXTS, trained(spark)), code_lengths(TEXTS, languages)
    )


def test_scoring_long_text_has_bounded_peak_memory(languages):
    text = pa.array([generate_text(random.Random(2), 10_000) * 300])
    tracemalloc.start()
    try:
        code_lengths(text, languages)
        assert sum(len(buckets) for buckets, _ in hash_subwords(text)) > text.nbytes
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 12 * text.nbytes
