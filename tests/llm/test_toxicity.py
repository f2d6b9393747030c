"""Tests for toxicity scoring. The insults in this file are made-up nonsense words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.llm.documents import SampleLimits
from holdfast.llm.jobs import toxicity_scores
from holdfast.llm.toxicity import fit_subword_model, hash_subwords
from holdfast.sources.inputs import open_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text

INSULTS = ["grumblewack", "snotwhistle", "blockjaw"]
MISSPELLED = ["grumblewak", "SNOTWHISSLE", "bl0ckjaws"]


def generate_texts_with(rng, insults, n):
    return [
        f"{generate_text(rng, 30)} {rng.choice(insults)}, {generate_text(rng, 10)}"
        for _ in range(n)
    ]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    texts = generate_texts_with(rng, INSULTS, 60) + generate_texts_with(rng, [""], 300)
    return fit_subword_model(pa.array(texts), np.repeat([1, 0], [60, 300]))


def test_model_generalizes_to_unseen_misspellings(model):
    rng = random.Random(2)
    assert model.scores(pa.array(generate_texts_with(rng, INSULTS, 50))).min() > 0.9
    assert (
        model.scores(
            pa.array([f"{generate_text(rng, 15)} {word}" for word in MISSPELLED])
        ).min()
        > 0.5
    )
    assert (
        model.scores(
            pa.array(generate_texts_with(rng, ["kindness"], 50) + EDGE_CASE_TEXTS[1:])
        ).max()
        < 0.5
    )


def test_score_is_softmax_of_mean_embedding_regardless_of_batch(model):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_texts_with(random.Random(3), MISSPELLED, 5),
    ]
    embeddings = dict(zip(model.buckets, model.embeddings, strict=True))
    for text, score in zip(texts, model.scores(pa.array(texts)), strict=True):
        buckets = np.concatenate(
            [buckets for buckets, _ in hash_subwords(pa.array([text]))]
        )
        mean_embedding = sum(
            (embeddings.get(b, 0) for b in buckets), np.zeros(8)
        ) / max(len(buckets), 1)
        exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum())


def test_subwords_are_character_ngrams_of_each_word():
    texts = pa.array(["a", "", "Été, abcd"])
    counts = [
        np.bincount(text_indices, minlength=3).tolist()
        for _, text_indices in hash_subwords(texts)
    ]
    assert counts == [[1, 0, 3 + 4], [0, 0, 2 + 3], [0, 0, 1 + 2], [0, 0, 1]]


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_score_is_constant_with_fewer_than_two_classes(labels, toxic):
    texts = pa.array(["some text"] * len(labels), pa.string())
    model = fit_subword_model(texts, np.array(labels, int))
    (score,) = set(model.scores(pa.array(["some text", ""])))
    assert (score >= 0.5) == toxic


def test_sample_respects_limits_regardless_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        *enumerate(generate_text(rng, 20) for _ in range(200)),
        (200, "x" * 5000),
        (None, "no id"),
    ]
    docs = make_df(spark, rows + rows[:50])
    labels = make_df(
        spark, [(n, [0, 1, None][n % 3]) for n in range(201)] * 2, "doc_id toxic"
    )
    assert SampleLimits(30, 10**6).draw(docs, labels, "toxic").count() == 30
    sample = SampleLimits(1000, 4000).draw(docs, labels, "toxic").collect()
    assert 3600 < sum(len(row.text) for row in sample) <= 4000
    assert {(row.text, row.label) for row in sample} <= {
        (text, n % 3) for n, text in rows[:200]
    }
    assert_rows_equal(
        SampleLimits(1000, 4000).draw(docs.repartition(7), labels, "toxic"), sample
    )


def test_job_is_accurate_on_held_out_labels_without_leakage(spark, source, tmp_path):
    labels = open_table(spark, source, "labels")
    scores = toxicity_scores(spark, source).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    true_labels = {row.doc_id: row.toxic for row in labels.collect()}
    eval_pairs = [
        (r.predicted, true_labels[r.doc_id])
        for r in scores
        if r.held_out and r.doc_id in true_labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) > 0.7

    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{source}/documents.parquet")
    assert_rows_equal(toxicity_scores(spark, str(tmp_path)), scores)
