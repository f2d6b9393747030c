import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.boosting import BoostingParams, fit_forest
from holdfast.llm.quality import drop_low_quality, score_quality, train_quality_model
from holdfast.sources.inputs import open_table
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    split_on_whitespace,
)


def brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def noisy():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(3000, 3))
    signal = (
        features[:, 0]
        + np.sin(4 * features[:, 0])
        - features[:, 1]
        + features[:, 2] ** 2
        - 1
    )
    return features, (signal + rng.normal(size=3000) > 0).astype(int)


def test_falls_back_to_heuristic_rules_without_labels(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é", "longer-than-eight", "#", " ", " ", " ", "\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 600))) for _ in range(200)]
    at_repeat_limit = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts += [
        *EDGE_CASE_TEXTS,
        at_repeat_limit,
        at_repeat_limit,
        generate_text(rng, 250_000) + " x y" * 9,
    ]
    docs = make_df(spark, enumerate(texts))
    model = train_quality_model(
        docs, make_df(spark, [(0, None), (None, 0)], "doc_id quality")
    )
    expected = [
        (n, *metrics, not metrics[-1], 0.5)
        for n, metrics in enumerate(map(brute_force, texts))
    ]
    assert_rows_equal(score_quality(docs, model).drop("text"), expected)


def test_forest_respects_monotonic_constraints(noisy):
    def margin_diffs(forest, feature):
        sweep = np.repeat(noisy[0][:100, None], 200, axis=1)
        sweep[:, :, feature] = np.linspace(-4, 4, 200)
        return np.diff(forest.margins(sweep.reshape(-1, 3)).reshape(100, 200))

    forest = fit_forest(*noisy, directions=[1, -1, 0])
    assert (
        margin_diffs(forest, 0).min() > -1e-12 and margin_diffs(forest, 1).max() < 1e-12
    )
    assert margin_diffs(forest, 2).min() < -0.1 and margin_diffs(forest, 2).max() > 0.1
    assert margin_diffs(fit_forest(*noisy, directions=[0, 0, 0]), 0).min() < -0.1


def test_vectorized_scoring_matches_recursive_tree_traversal(noisy):
    features, labels = noisy
    forest = fit_forest(
        features[500:], labels[500:], [1, -1, 0], BoostingParams(trees=30, depth=4)
    )

    def traverse(row, tree, node=1):
        if node >= 16:
            return forest.value[tree, node]
        go_right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        return traverse(row, tree, 2 * node + go_right)

    expected = [
        forest.bias + sum(traverse(row, tree) for tree in range(30))
        for row in features[:500]
    ]
    assert forest.margins(features[:500]) == pytest.approx(expected)
    assert np.mean((np.array(expected) > 0) == labels[:500]) > 0.8


def test_model_is_accurate_on_held_out_documents(spark, source):
    docs, labels = (open_table(spark, source, name) for name in ("documents", "labels"))
    model = train_quality_model(docs, labels.where("doc_id % 3 != 0"))
    held_out = score_quality(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    keep_rate = F.avg(F.col("kept").cast("int"))
    rate_by_label = dict(
        held_out.where("NOT base_failed").groupBy("quality").agg(keep_rate).collect()
    )
    assert rate_by_label[0] < 0.1 and rate_by_label[1] > 0.98
    assert physical_plan(drop_low_quality(docs, model)).count(") ArrowEvalPython") == 1
