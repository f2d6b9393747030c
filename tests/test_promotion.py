"""Tests for candidate model evaluation and promotion."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier

from holdfast import cli
from holdfast.functions.labels import LABEL
from holdfast.ml.experiments import TUNED_MODEL, churn_model_tuning
from holdfast.ml.features import MissingClassError
from holdfast.ml.model import PROBABILITY, Boosting, MissingModelError, load_model
from holdfast.ml.splits import stratified_split
from holdfast.ml.training import holdout_predictions
from holdfast.scoring.portfolio import SCORES, portfolio_scoring
from holdfast.scoring.promotion import (
    DEFAULT_CANDIDATES,
    Candidate,
    model_promotion,
    saved_models,
    use_model,
)
from holdfast.sources.schemas import CUSTOMERS
from holdfast.sources.tables import Table
from tests.comparing import assert_rows_equal, pairwise_auc
from tests.inputs import make_edge_case_rows, write_tables

FEW_TREES = Boosting(trees=3, learning_rate=0.3, min_leaf_rows=5)
FAST_CANDIDATES = [
    replace(candidate, settings=FEW_TREES) for candidate in DEFAULT_CANDIDATES
]


def collect_probabilities(df) -> list:
    return df.select("customer_id", PROBABILITY).collect()


def test_promotes_best_validation_auc_and_allows_switching_models(
    spark, source, target
):
    result_df = model_promotion(spark, source, target, candidates=FAST_CANDIDATES)
    result_pdf = result_df.toPandas()
    validation_groups = result_pdf[result_pdf.split == "validation"].groupby(
        "candidate"
    )
    aucs = {
        name: pairwise_auc(group[PROBABILITY], group[LABEL])
        for name, group in validation_groups
    }
    best_name = max(aucs, key=aucs.get)
    feature_counts = {"base": 10, "extended": 16, "tuned": 10}
    summary_df = result_df.select(
        "candidate", "n_features", "validation_auc", "in_use"
    ).distinct()
    assert_rows_equal(
        summary_df,
        [
            (name, feature_counts[name], aucs[name], name == best_name)
            for name in feature_counts
        ],
    )

    published_df = Table(spark, target, SCORES).read()
    best_scores = collect_probabilities(result_df.where("in_use"))
    assert_rows_equal(
        published_df.select("model").distinct(), [(f"candidate_{best_name}@1",)]
    )
    assert_rows_equal(collect_probabilities(published_df), best_scores)
    assert_rows_equal(
        collect_probabilities(portfolio_scoring(spark, source, target)), best_scores
    )

    best_trial = (
        churn_model_tuning(spark, source, target, settings=FEW_TREES)
        .where("chosen")
        .first()
    )
    tuned_params = load_model(spark, target, "candidate_tuned").settings
    assert (tuned_params.learning_rate, tuned_params.max_depth, tuned_params.trees) == (
        *best_trial[:2],
        best_trial.n_trees,
    )
    split_sizes = result_pdf[result_pdf.in_use].split.value_counts()
    assert (split_sizes["fit"], split_sizes["validation"]) == (
        best_trial.n_fit,
        best_trial.n_validation,
    )
    assert (result_pdf.split.isna() == ~result_pdf[LABEL].isin([0, 1])).all()
    holdout_df = (
        stratified_split(spark, source).where("split = 'test'").select("customer_id")
    )
    assert_rows_equal(
        holdout_df,
        result_df.where("in_use AND split = 'test'").select("customer_id").collect(),
    )

    extended_df = result_df.where("candidate = 'extended'")
    scores_df = use_model(spark, target, "candidate_extended")
    assert_rows_equal(
        collect_probabilities(scores_df), collect_probabilities(extended_df)
    )
    predictions_df = holdout_predictions(spark, source, target)
    assert_rows_equal(
        collect_probabilities(predictions_df),
        collect_probabilities(extended_df.where("split IS NOT NULL")),
    )
    use_model(spark, target, TUNED_MODEL)
    active_model_df = (
        saved_models(spark, target).where("in_use").select("version", "model")
    )
    assert_rows_equal(active_model_df, [(3, f"{TUNED_MODEL}@1")])
    assert_rows_equal(
        collect_probabilities(use_model(spark, target, version=1)), best_scores
    )


def test_holdout_rows_do_not_leak_into_training_or_model_selection(
    spark, awkward, tmp_path
):
    before_df = model_promotion(spark, awkward, candidates=FAST_CANDIDATES)
    tables = make_edge_case_rows()
    holdout_ids = {
        row.customer_id for row in before_df.where("split = 'test'").collect()
    }
    tables[CUSTOMERS] = [
        (row[0], None, "Pro", "9999", None) if row[0] in holdout_ids else row
        for row in tables[CUSTOMERS]
    ]
    after_df = model_promotion(
        spark, write_tables(tmp_path, tables), candidates=FAST_CANDIDATES
    )
    non_holdout_filter = "split IS DISTINCT FROM 'test'"
    assert_rows_equal(
        after_df.where(non_holdout_filter),
        before_df.where(non_holdout_filter).collect(),
    )


def test_candidates_and_tuning_fit_each_configuration_once(spark, awkward, monkeypatch):
    original_fit, fit_calls = GBTClassifier.fit, []

    def fit_spy(estimator, df):
        n_features = df.schema["features"].metadata["ml_attr"]["num_attrs"]
        fit_calls.append((n_features, estimator.getStepSize(), estimator.getMaxDepth()))
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    candidates = [
        replace(candidate, settings=Boosting(trees=2))
        for candidate in DEFAULT_CANDIDATES
    ]
    model_promotion(spark, awkward, candidates=candidates)
    grid = [(10, rate, depth) for rate in (0.04, 0.1) for depth in (3, 5)]
    assert sorted(fit_calls) == [*grid, (16, 0.04, 3)]


def test_ties_break_by_name_and_failed_run_keeps_active_model(
    spark, awkward, target, stop_before_publishing
):
    tied_candidates = [Candidate(name, ["mrr"], FEW_TREES) for name in ("b", "a")]
    model_promotion(spark, awkward, target, candidates=tied_candidates)
    predictions_before = holdout_predictions(spark, awkward, target).collect()
    with stop_before_publishing(SCORES):
        model_promotion(
            spark, awkward, target, candidates=[Candidate("a", settings=FEW_TREES)]
        )
    for kwargs in ({"name": SCORES}, {"version": 2}):
        with pytest.raises(MissingModelError):
            use_model(spark, target, **kwargs)
    model = load_model(spark, target)
    assert (model.name, model.features) == ("candidate_a@1", ("mrr",))
    assert_rows_equal(holdout_predictions(spark, awkward, target), predictions_before)


def test_promotion_raises_on_invalid_candidates_or_missing_class(spark, empty, target):
    for candidates in (
        [],
        [Candidate("a")] * 2,
        [Candidate("../a")],
        [Candidate("a", [LABEL])],
    ):
        with pytest.raises(ValueError, match="distinct names|Neither the plan"):
            model_promotion(spark, empty, target, candidates=candidates)
    with pytest.raises(MissingClassError, match="Fitting"):
        model_promotion(spark, empty, target)


def test_cli_parses_candidates_from_json():
    lean_json = '{"name": "lean", "features": ["mrr"], "settings": {"trees": 9}}'
    argv = [
        "model_promotion",
        "--source",
        "in",
        "--candidates",
        lean_json,
        '{"name": "usual"}',
    ]
    expected = [Candidate("lean", ["mrr"], Boosting(trees=9)), Candidate("usual")]
    assert cli.build_parser().parse_args(argv).candidates == expected
