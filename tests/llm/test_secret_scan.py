"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import random
import re
import string
import unittest

import pyspark.ml.classification
import pytest
from pyspark.sql import functions as F

from holdfast.llm.jobs import secret_scan
from holdfast.llm.secret_samples import generate_samples
from holdfast.llm.secret_scan import find_secrets, train_randomness_model
from tests.comparing import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(generate_samples(spark))


def reference_secret_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in KINDS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def detection_rate(spark, model, tokens):
    result = find_secrets(
        make_df(spark, enumerate(f"see {token}." for token in tokens)), model
    )
    return result.where(F.array_contains("secrets.kind", "random")).count() / len(
        tokens
    )


def test_pattern_rules_match_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "Secret'",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["é", "abc", "token=", "AKIA", "ABCDEFGH", "0123456789ab", "x.y/z+w"]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        f"😀 token={'ab12' * 6} " * 20_000,
    ]
    make_df(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    for row in secret_scan(spark, str(tmp_path)).collect():
        spans = reference_secret_spans(texts[row.doc_id])
        expected = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:4] == tuple(
            sum(span[2] == kind for span in spans) for kind in KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == expected


def test_detects_unseen_random_strings(spark, model):
    rng = random.Random(2)
    letters = string.ascii_letters
    alphabets = [
        letters + string.digits,
        letters + string.digits + "+/",
        "0123456789ABCDEF",
    ]
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    assert (
        detection_rate(spark, model, tokens + [f"key_live_{token}" for token in tokens])
        > 0.97
    )


def test_false_positive_rate_is_low_on_unseen_identifiers(spark, model):
    namespaces = (
        unittest.TestCase,
        F,
        pytest,
        pyspark.ml.classification.GBTClassifier,
        BaseException,
    )
    names = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    ]
    names += [
        "123e4567-e89b-12d3-a456-426614174000",
        "4000123412341234",
        "internationalization",
    ]
    assert len(names) > 80 and detection_rate(spark, model, names) < 0.02


def test_falls_back_to_pattern_rules_without_training_samples(spark):
    samples = spark.createDataFrame(
        [(None, True), ("a", None)], "sample string, is_random boolean"
    )
    docs = make_df(spark, [(1, "é passwd: Zq8vN2xLw7Kp0RtY5")])
    (row,) = find_secrets(docs, train_randomness_model(samples)).collect()
    assert row.secrets == [(2, 27, "assign", 10)]


def test_scan_uses_no_python_udfs_or_shuffles(spark, source):
    assert not re.search(
        "Python|Arrow|Exchange", physical_plan(secret_scan(spark, source))
    )
