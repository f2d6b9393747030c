"""Tests for splits, training and experiments, using brute-force references and holdout data."""

import math
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from holdfast.functions.labels import LABEL
from holdfast.ml import experiments, metrics, segments, training
from holdfast.ml.baseline import logistic_baseline
from holdfast.ml.features import MODEL_FEATURES, MissingClassError, build_training_frame
from holdfast.ml.importance import feature_importance, permutation_importance
from holdfast.ml.model import (
    DEFAULT_BOOSTING,
    MODEL,
    PROBABILITY,
    Boosting,
    MissingModelError,
    fit_model,
    load_model,
    save_model,
    make_cached_fit,
)
from holdfast.ml.splits import (
    Examples,
    stratified_kfold_splits,
    hold_out,
    stratified_split,
)
from holdfast.plain_sql import render_statement
from holdfast.plans.mart import fct_customer_kpis, read_mart
from holdfast.scoring.portfolio import portfolio_scoring
from holdfast.scoring.scenarios import scenario_scoring, what_if_scoring
from holdfast.sources.files import Location
from holdfast.sources.scratch import checkpoint_folder
from holdfast.sources.tables import Table
from holdfast.sources.versions import Versions
from tests.comparing import assert_rows_equal, pairwise_auc, run_sql

# A small ensemble for tests that do not depend on the number of trees.
FEW_TREES = Boosting(trees=6, learning_rate=0.3)


@pytest.fixture(scope="module")
def examples(spark, warehouse):
    return Examples.of(
        build_training_frame(read_mart(spark, warehouse), (*MODEL_FEATURES, "plan"))
    )


@pytest.fixture(scope="module")
def predictions(spark, source, warehouse):
    return training.holdout_predictions(spark, source, warehouse).toPandas()


def predict_probabilities(model, df) -> dict[str, float]:
    return dict(model.score(df).select("customer_id", PROBABILITY).collect())


@pytest.mark.parametrize("tables", ["source", "awkward", "empty"])
def test_stratified_split_has_exact_class_counts(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    rows = stratified_split(spark, source_dir).collect()
    labelled = run_sql(source_dir, render_statement("model_frame")).select(
        "customer_id", LABEL
    )
    assert_rows_equal([row[:2] for row in rows], labelled.fetchall())
    n_test = math.ceil(len(rows) / 5)
    n_churned = sum(row.churn_status for row in rows)
    n_test_churned = math.floor(n_test * n_churned / max(len(rows), 1) + 0.5)
    expected_counts = Counter({0: n_test - n_test_churned, 1: n_test_churned})
    assert (
        Counter(row.churn_status for row in rows if row.split == "test")
        == expected_counts
    )
    assert all(row.class_test_rows == expected_counts[row.churn_status] for row in rows)


def test_training_uses_seeded_stratified_split(spark, source, predictions):
    def get_assignments(**kwargs) -> dict:
        split_df = stratified_split(spark, source, **kwargs)
        return dict(split_df.select("customer_id", "split").collect())

    assert get_assignments() == dict(
        zip(predictions.customer_id, predictions.split, strict=True)
    )
    assert get_assignments() != get_assignments(seed=1)


def test_kfold_holds_out_each_row_once_without_leakage(examples):
    all_rows = set(examples.rows.collect())
    held_out_rows = []
    for split in stratified_kfold_splits(examples, 5):
        train, test = split.train.rows.collect(), split.test.rows.collect()
        assert set(train) == all_rows - set(test)
        assert Counter(row.churn_status for row in test) == split.test.sizes
        assert Counter(row.churn_status for row in train) == split.train.sizes
        held_out_rows += test
    assert_rows_equal(held_out_rows, all_rows)


def test_holdout_metrics_are_correct_and_meet_thresholds(spark, warehouse, predictions):
    test = predictions[predictions.split == "test"]
    evaluation_df = Table(spark, warehouse, training.EVALUATION).read()
    report = {row.label: row for row in evaluation_df.collect()}
    assert (predictions.predicted == (predictions[PROBABILITY] > 0.5)).all()
    for label in (0, 1):
        stats = report[str(label)]
        true_pos = (test.predicted == label) & (test[LABEL] == label)
        assert stats.support == (test[LABEL] == label).sum()
        assert stats.precision == pytest.approx(
            true_pos.sum() / (test.predicted == label).sum()
        )
        assert stats.recall == pytest.approx(true_pos.sum() / stats.support)
        assert stats.train_rows == len(predictions) - len(test)
    assert report["1"].accuracy >= 0.65 and report["1"].f1 >= 0.35
    assert pairwise_auc(test[PROBABILITY], test[LABEL]) >= 0.75


def test_class_with_no_predictions_scores_zero(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], f"{LABEL} int")
    expected = [
        ("0", 0.75, 1.0, 6 / 7, 3, 0.75),
        ("1", 0.0, 0.0, 0.0, 1, 0.75),
        ("macro_avg", 0.375, 0.5, 3 / 7, 4, 0.75),
        ("weighted_avg", 0.5625, 0.75, 9 / 14, 4, 0.75),
    ]
    assert_rows_equal(metrics.compute_class_metrics(df, F.lit(0)), expected)


def test_quality_by_plan_matches_reference_metrics(
    spark, source, warehouse, predictions
):
    plans = run_sql(source, render_statement("stg_customers")).df()
    expected = []
    for plan, group in (
        predictions[predictions.split == "test"].merge(plans).groupby("plan")
    ):
        y_true, y_pred = group[LABEL], group.predicted
        f1 = 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
        auc = pairwise_auc(group[PROBABILITY], y_true)
        expected.append(
            (plan, len(group), int(y_true.sum()), (y_true == y_pred).mean(), f1, auc)
        )
    assert_rows_equal(
        training.model_quality_by_plan(spark, source, warehouse), expected
    )


def test_saved_model_has_default_features_and_hyperparameters(spark, warehouse):
    model = load_model(spark, warehouse)
    assert (model.features, model.settings) == (MODEL_FEATURES, DEFAULT_BOOSTING)
    assert model.trees.treeWeights[1:] == [0.04] * 99
    assert (model.trees.getSeed(), model.trees.getMinInstancesPerNode()) == (90, 20)


def test_model_is_independent_of_test_rows_and_partitioning(
    spark, warehouse, examples, target
):
    split = hold_out(examples)
    mart_df = read_mart(spark, warehouse)
    masked_cols = {
        name: F.when(split.is_test, -1).otherwise(F.col(name))
        for name in MODEL_FEATURES
    }
    training.train_model(
        mart_df.withColumns(masked_cols).repartition(5), target, FEW_TREES
    )
    saved = load_model(spark, target)
    reference = fit_model(split.train, FEW_TREES)
    assert predict_probabilities(saved, mart_df) == predict_probabilities(
        reference, mart_df
    )


def test_model_is_independent_of_default_parallelism(spark, monkeypatch):
    noise = {name: F.hash("id", F.lit(name)) / 2**31 for name in MODEL_FEATURES}
    df = spark.range(25_000).withColumns(
        noise | {"customer_id": F.col("id").cast("string")}
    )
    examples = Examples.of(
        df.withColumn(LABEL, F.expr("int(mrr + total_logins > 0.5)"))
    )
    probabilities = []
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        probabilities.append(predict_probabilities(fit_model(examples, FEW_TREES), df))
    assert probabilities[0] == probabilities[1]


def test_checkpoint_truncates_lineage_preserves_predictions_and_is_cleaned_up(
    spark, monkeypatch
):
    noise = {name: F.hash("id", F.lit(name)) / 2**31 for name in MODEL_FEATURES}
    df = spark.range(15_000).withColumns(
        noise | {"customer_id": F.col("id").cast("string")}
    )
    examples = Examples.of(
        df.withColumn(LABEL, F.expr("int(mrr + total_logins > 0.5)"))
    )
    original_fit, lineages = GBTClassifier.fit, []

    def record_lineage_and_fit(estimator, vectors_df):
        lineages.append(vectors_df.rdd.toDebugString().decode())
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(GBTClassifier, "fit", record_lineage_and_fit)
    monkeypatch.setattr("holdfast.ml.model.TASK_ROWS", 8_000)
    checkpoint_dir = Location(spark, checkpoint_folder(spark))
    existing_entries = set(checkpoint_dir.children())
    checkpointed = fit_model(examples, Boosting(trees=2))
    assert (
        "Shuffled" not in lineages[0]
        and set(checkpoint_dir.children()) <= existing_entries
    )

    monkeypatch.setattr("holdfast.ml.model.scratch_checkpoint", nullcontext)
    reference = fit_model(examples, Boosting(trees=2))
    assert "Shuffled" in lineages[1]
    assert predict_probabilities(checkpointed, df) == predict_probabilities(
        reference, df
    )


def test_custom_features_are_used_in_training_and_scoring(spark, awkward, target):
    features = ("tickets_per_login", "plan", "mrr")
    training.churn_model_train(
        spark, awkward, target, settings=FEW_TREES, features=features
    )
    model = load_model(spark, target)
    scores_df = portfolio_scoring(spark, awkward, target)
    assert model.features == features
    expected = predict_probabilities(model, read_mart(spark, target))
    assert_rows_equal(scores_df.select("customer_id", PROBABILITY), expected.items())
    assert {
        row.n_changed for row in what_if_scoring(spark, awkward, target).collect()
    } == {0, 1}
    with pytest.raises(ValueError, match="scenarios lack: tickets_per_login, plan"):
        scenario_scoring(spark, awkward, target)
    with pytest.raises(ValueError, match=f"measure of the mart: {LABEL}"):
        training.train_on_published_mart(spark, target, features=["mrr", LABEL])


def test_save_overwrites_model_and_load_raises_if_missing_or_corrupt(
    spark, examples, target
):
    with pytest.raises(MissingModelError, match=f"{target}/{MODEL}"):
        load_model(spark, target)
    for n_trees in (1, 2):
        save_model(spark, fit_model(examples, Boosting(trees=n_trees)), target)
    assert load_model(spark, target).trees.getNumTrees == 2
    (model_dir,) = Versions(spark, target, MODEL).folders()
    for path in Path(model_dir).glob("stages/*/data/*.parquet"):
        path.write_bytes(b"damaged for the test")
    with pytest.raises(MissingModelError, match=f"{target}/{MODEL} cannot be read"):
        load_model(spark, target)


def test_training_raises_on_missing_class(spark, warehouse, empty, target):
    with pytest.raises(MissingClassError, match="0 churned"):
        training.train_model(
            read_mart(spark, warehouse).where(F.col(LABEL) == 0), target
        )
    with pytest.raises(MissingClassError):
        logistic_baseline(spark, empty)


def test_model_scores_unseen_plan_category(examples):
    model = fit_model(examples, FEW_TREES, ("plan", "days_since_last_login"))
    scores = predict_probabilities(
        model, examples.rows.withColumn("plan", F.lit("platinum"))
    )
    assert len(scores) == examples.n_rows and all(0 < p < 1 for p in scores.values())


def test_loss_by_tree_count_matches_balanced_log_loss_of_smaller_model(examples):
    split = hold_out(examples)
    losses = fit_model(split.train, FEW_TREES).loss_by_tree_count(split.test)
    scored = (
        fit_model(split.train, replace(FEW_TREES, trees=3))
        .score(split.test.rows)
        .toPandas()
    )
    loss = -np.log(
        scored[PROBABILITY].where(scored[LABEL] == 1, 1 - scored[PROBABILITY])
    )
    assert len(losses) == FEW_TREES.trees
    assert losses[2] == pytest.approx(loss.groupby(scored[LABEL]).mean().mean())


def test_cached_fit_matches_fresh_fit_at_any_tree_count(spark, examples, target):
    cached_fit = make_cached_fit()
    features = ("plan", "mrr", "days_since_last_login")
    for n_trees in (3, 1, 4):
        params = replace(FEW_TREES, trees=n_trees)
        losses = cached_fit(examples, params, features).loss_by_tree_count(examples)
        save_model(spark, cached_fit(examples, params, features), target)
        cached = load_model(spark, target)
        fresh = fit_model(examples, params, features)
        assert predict_probabilities(cached, examples.rows) == predict_probabilities(
            fresh, examples.rows
        )
        assert losses == fresh.loss_by_tree_count(examples)
        assert (cached.settings, cached.trees.numFeatures) == (params, len(features))
        assert (cached.trees.getMaxIter(), cached.trees.getSeed()) == (
            n_trees,
            params.seed,
        )


def test_calibration_corrects_for_class_weights(spark, source, warehouse, predictions):
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    p = test[PROBABILITY]
    y_true = test[LABEL]
    prior = train[LABEL].mean()
    calibrated = p * prior / (p * prior + (1 - p) * (1 - prior))
    expected = []
    for bin_no in range(1, 11):
        in_bin = np.minimum(10, np.floor(10 * p) + 1) == bin_no
        means = [
            v[in_bin].mean() if in_bin.any() else None for v in (y_true, p, calibrated)
        ]
        counts = int(in_bin.sum()), int(y_true[in_bin].sum())
        expected.append((bin_no, *counts, *means, len(test), int(y_true.sum())))
    assert_rows_equal(training.score_calibration(spark, source, warehouse), expected)
    assert abs(calibrated.mean() - y_true.mean()) < 0.05 < p.mean() - y_true.mean()


def test_login_recency_is_among_top_features(spark, source, warehouse, predictions):
    test = predictions[predictions.split == "test"]
    ranking = (
        feature_importance(spark, source, warehouse).orderBy("position").toPandas()
    )
    assert sorted(ranking.feature) == sorted(MODEL_FEATURES)
    assert list(ranking.position) == list(range(1, 11)) and set(ranking.n_test) == {
        len(test)
    }
    assert np.allclose(ranking.base_auc, pairwise_auc(test[PROBABILITY], test[LABEL]))
    assert np.allclose(ranking.importance, ranking.base_auc - ranking.shuffled_auc)
    assert ranking.importance.is_monotonic_decreasing
    assert "days_since_last_login" in list(ranking.feature[:3])


def test_unused_features_have_zero_importance(examples):
    stump = fit_model(examples, Boosting(trees=1, max_depth=1))
    used, *unused = (
        permutation_importance(stump, examples.rows, 3, 1).orderBy("position").collect()
    )
    assert used.shuffled_auc == pytest.approx(0.5, abs=0.05)
    assert [row.feature for row in unused] == sorted(
        set(MODEL_FEATURES) - {used.feature}
    )
    assert all(
        row.importance == 0 and row.shuffled_auc == row.base_auc for row in unused
    )


def test_cross_validation_folds_are_stratified(spark, source, examples):
    folds = experiments.churn_cross_validation(spark, source, settings=FEW_TREES)
    folds = folds.orderBy("fold").toPandas()
    assert list(folds.fold) == [1, 2, 3, 4, 5]
    for label, counts in enumerate([folds.n_test - folds.n_churned, folds.n_churned]):
        assert list(counts) == [
            len(range(start, examples.sizes[label], 5)) for start in range(5)
        ]
    assert set(folds.n_train + folds.n_test) == {examples.n_rows}
    assert folds.auc.mean() >= 0.68


def test_both_feature_sets_are_evaluated_on_same_holdout(spark, source, predictions):
    sizes = predictions.split.value_counts()
    rows = experiments.extended_feature_model(
        spark, source, settings=FEW_TREES
    ).collect()
    assert sorted(row[:2] for row in rows) == [("base", 10), ("extended", 16)]
    assert {(row.n_train, row.n_test) for row in rows} == {
        (sizes["train"], sizes["test"])
    }
    assert all(row.auc >= 0.65 for row in rows)


def test_tuning_saves_and_evaluates_lowest_loss_candidate(
    spark, source, examples, target
):
    rows = experiments.churn_model_tuning(
        spark, source, target, settings=FEW_TREES
    ).collect()
    split = hold_out(examples)
    best = min(rows, key=lambda row: row.validation_loss)
    assert sorted(row[:2] for row in rows) == [(0.04, 3), (0.04, 5), (0.1, 3), (0.1, 5)]
    assert all(
        row.chosen == (row.test_auc is not None) == (row == best) for row in rows
    )
    assert (
        best.n_validation
        == math.ceil(split.train.n_rows / 5)
        == split.train.n_rows - best.n_fit
    )

    model = load_model(spark, target, experiments.TUNED_MODEL)
    assert model.settings == Boosting(best.n_trees, best.learning_rate, best.max_depth)
    test = model.score(split.test.rows).toPandas()
    assert best.test_auc == pytest.approx(pairwise_auc(test[PROBABILITY], test[LABEL]))
    assert best.test_auc >= 0.65
    assert DEFAULT_BOOSTING.max_depth in {row.max_depth for row in rows}

    mart_df = fct_customer_kpis(spark, source, target)
    experiments.use_tuned_model(spark, target)
    scores_df = portfolio_scoring(spark, source, target).select(
        "customer_id", PROBABILITY
    )
    assert_rows_equal(scores_df, predict_probabilities(model, mart_df).items())


def standard_scores(values: np.ndarray) -> np.ndarray:
    stddev = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(stddev > 0, stddev, 1)


@pytest.mark.parametrize("tables", ["source", "awkward"])
def test_logistic_baseline_matches_newton_solver(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    pdf = run_sql(source_dir, render_statement("model_frame")).df()
    values = pdf[list(MODEL_FEATURES)].to_numpy(float)
    y = pdf[LABEL].to_numpy()
    x = np.column_stack([standard_scores(values), np.ones(len(y))])
    weight = 0.5 / np.bincount(y)[y]
    ridge = np.diag([0.01] * len(MODEL_FEATURES) + [0])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weight * p * (1 - p)) @ x + ridge
        beta -= np.linalg.solve(hessian, x.T @ (weight * (p - y)) + ridge @ beta)

    actual = logistic_baseline(spark, source_dir).toPandas()
    assert list(actual.term) == [*MODEL_FEATURES, "intercept"]
    assert np.allclose(actual.odds_ratio, np.exp(beta), rtol=2e-4)
    assert np.allclose(actual["mean"], [*values.mean(axis=0), np.nan], equal_nan=True)
    assert np.allclose(actual.stddev, [*values.std(axis=0), np.nan], equal_nan=True)


def test_segmentation_converges_to_compact_clusters(spark, source):
    mart = run_sql(source, render_statement("fct_customer_kpis")).df()
    pdf = mart.merge(
        segments.customer_segments(spark, source).toPandas(), validate="1:1"
    )
    assert len(pdf) == len(mart) and list(pdf.segment.value_counts().index) == [
        1,
        2,
        3,
        4,
    ]
    points = standard_scores(
        np.log1p(pdf[list(segments.BEHAVIOUR_FEATURES)].clip(lower=0).to_numpy(float))
    )
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(pdf.distance, distances[np.arange(len(pdf)), pdf.segment - 1])
    assert (distances.argmin(axis=1) + 1 == pdf.segment).mean() >= 0.98
    assert (pdf.distance**2).sum() <= 0.4 * (points**2).sum()


def test_segment_count_is_capped_by_distinct_points(spark, empty):
    df = spark.range(9).selectExpr(
        "string(id) AS customer_id", "int(id < 3) AS x", "0.1D AS y"
    )
    result_df = segments.segment(df, ["x", "y"], segments=4, seed=1)
    assert_rows_equal(result_df, [(str(n), 2 if n < 3 else 1, 0.0) for n in range(9)])
    assert segments.customer_segments(spark, empty).isEmpty()
