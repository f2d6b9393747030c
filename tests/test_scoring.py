"""Tests that compare the scoring jobs with a row-by-row evaluation of the saved trees."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from holdfast import DEFAULT_AS_OF
from holdfast.functions.labels import LABEL
from holdfast.ml.features import MODEL_FEATURES, build_training_frame
from holdfast.ml.model import (
    Boosting,
    MissingModelError,
    fit_model,
    save_model,
    read_tree_nodes,
)
from holdfast.ml.splits import Examples
from holdfast.ml.training import churn_model_train, train_on_published_mart
from holdfast.plain_sql import render_statement
from holdfast.plans.mart import publish_mart, read_published_mart, read_mart
from holdfast.plans.refresh import DEFAULT_REFRESH_DATE, kpi_incremental_refresh
from holdfast.scoring import explanations, follow_up, portfolio, scenarios
from holdfast.sources.inputs import SourceError, read_source
from holdfast.sources.schemas import LABELS, SCENARIOS
from holdfast.sources.tables import Table
from holdfast.streaming.answers import score_scenario_stream, stream_scenario_scoring
from holdfast.streaming.runner import Pace
from tests.comparing import assert_rows_equal, pairwise_auc, run_sql
from tests.inputs import add_file, make_edge_case_rows

BANDS = ["low", "medium", "high"]
ACTIONS = ["maintain_and_upsell", "monitor_and_check_in", "engage_now"]


def level(probability: float) -> int:
    return (probability >= 0.3) + (probability >= 0.5)


def expected_assessment(probability: float) -> tuple:
    return (
        probability,
        f"{probability:.1%}",
        BANDS[level(probability)],
        ACTIONS[level(probability)],
    )


def query_records_by_key(source: str, sql: str, key: str) -> dict:
    return {row[key]: row for row in run_sql(source, sql).to_arrow_table().to_pylist()}


class ReferenceEnsemble:
    """Pure Python reference implementation for evaluating the saved tree ensemble."""

    def __init__(self, nodes, learning_rate: float):
        self.nodes = {
            (node.treeID, node.id): node.asDict(recursive=True) for node in nodes
        }
        self.weights = {
            node.treeID: learning_rate if node.treeID else 1.0 for node in nodes
        }

    def _expected(self, tree_id: int, node_id: int, features: dict) -> float:
        node = self.nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return node["prediction"]
        children = (node["leftChild"], node["rightChild"])
        split = node["split"]
        if (name := MODEL_FEATURES[split["featureIndex"]]) in features:
            goes_right = (features[name] or 0) > split["leftCategoriesOrThreshold"][0]
            return self._expected(tree_id, children[goes_right], features)
        weighted_values = (
            self.nodes[tree_id, c]["rawCount"] * self._expected(tree_id, c, features)
            for c in children
        )
        return sum(weighted_values) / node["rawCount"]

    def log_odds(self, features: dict) -> float:
        """Return the predicted log-odds.

        Splits on a feature absent from ``features`` average both branches, weighted by their
        training row counts.
        """
        return 2 * sum(
            w * self._expected(tree_id, 0, features)
            for tree_id, w in self.weights.items()
        )

    def probability(self, features: dict) -> float:
        return 1 / (1 + math.exp(-self.log_odds(features)))


@pytest.fixture(scope="module")
def forest(spark, warehouse):
    return ReferenceEnsemble(read_tree_nodes(spark, warehouse).collect(), 0.04)


@pytest.fixture(scope="module")
def customers(source, forest):
    """Return mart rows keyed by customer ID, each with its reference churn probability ``p``."""
    mart = query_records_by_key(
        source, render_statement("fct_customer_kpis"), "customer_id"
    )
    return {key: row | {"p": forest.probability(row)} for key, row in mart.items()}


@pytest.fixture(scope="module")
def remaining_by_plan(customers):
    rows_by_plan = defaultdict(list)
    for row in customers.values():
        if row["churn_status"] != 1:
            rows_by_plan[row["plan"]].append(row | {"mrr": row["mrr"] or 0.0})
    return rows_by_plan


@pytest.fixture
def deep_model(spark, warehouse, target):
    """Fit a model with a few deep trees and save it under ``target``."""
    examples = Examples.of(build_training_frame(read_mart(spark, warehouse)))
    model = fit_model(examples, Boosting(trees=3, learning_rate=0.5, max_depth=5))
    save_model(spark, model, target)
    return model


def mean_or_none(values: list[float]) -> float | None:
    return sum(values) / len(values) if values else None


def expected_scenario_results(source: str, forest: ReferenceEnsemble) -> list[tuple]:
    return [
        (
            (key, True, None, *expected_assessment(forest.probability(row)))
            if row["accepted"]
            else (key, False, row["reason"], None, None, None, None)
        )
        for key, row in query_records_by_key(
            source, render_statement("scenario_validation"), "scenario_id"
        ).items()
    ]


def test_every_customer_is_scored(spark, source, warehouse, customers):
    expected = [
        (key, c["plan"], c["mrr"], *expected_assessment(c["p"]))
        for key, c in customers.items()
    ]
    assert_rows_equal(portfolio.portfolio_scoring(spark, source, warehouse), expected)
    labelled = [(c["p"], c[LABEL]) for c in customers.values() if c[LABEL] in (0, 1)]
    assert pairwise_auc(*zip(*labelled, strict=True)) >= 0.7


def test_scoring_needs_no_labels_and_overwrites_only_its_date_partition(
    spark, warehouse, target, deep_model, customers
):
    mart_df = read_mart(spark, warehouse).drop("churn_status")
    first_date = DEFAULT_REFRESH_DATE.replace(day=1)
    second_date = DEFAULT_REFRESH_DATE
    for as_of in (first_date, second_date, second_date):
        publish_mart(mart_df, target, as_of)
        scores_df = portfolio.score_portfolio(spark, target)
        assert all(f"part={as_of}" in path for path in scores_df.inputFiles())
    stored_df = Table(spark, target, portfolio.SCORES).read()
    assert_rows_equal(
        stored_df.groupBy("as_of").count(),
        [(day, len(customers)) for day in (first_date, second_date)],
    )


def test_saved_model_is_reused_without_retraining(spark, awkward, target, deep_model):
    forest = ReferenceEnsemble(
        read_tree_nodes(spark, target).collect(), deep_model.settings.learning_rate
    )
    mart = query_records_by_key(
        awkward, render_statement("fct_customer_kpis"), "customer_id"
    )
    expected = [
        (k, c["plan"], c["mrr"], *expected_assessment(forest.probability(c)))
        for k, c in mart.items()
    ]
    assert_rows_equal(portfolio.portfolio_scoring(spark, awkward, target), expected)


def test_scoring_raises_on_missing_model(spark, source, target):
    with pytest.raises(MissingModelError, match=target):
        portfolio.score_portfolio(spark, target)
    for job in (scenarios.score_scenarios, score_scenario_stream):
        with pytest.raises(MissingModelError, match=target):
            job(spark, source, target)


def test_revenue_at_risk_lists_every_band_of_every_plan(
    spark, source, warehouse, remaining_by_plan
):
    expected = []
    for plan, rows in remaining_by_plan.items():
        plan_totals = len(rows), math.fsum(row["mrr"] for row in rows)
        for band in BANDS:
            band_rows = [row for row in rows if BANDS[level(row["p"])] == band]
            revenue = math.fsum(row["mrr"] for row in band_rows)
            weighted_revenue = math.fsum(row["mrr"] * row["p"] for row in band_rows)
            mean_probability = mean_or_none([row["p"] for row in band_rows])
            expected.append(
                (
                    plan,
                    band,
                    len(band_rows),
                    revenue,
                    weighted_revenue,
                    mean_probability,
                    *plan_totals,
                )
            )
    assert_rows_equal(portfolio.revenue_at_risk(spark, source, warehouse), expected)


@pytest.mark.parametrize("group_limit", ["1000", "99"])
def test_worklist_returns_top_customers_per_plan_by_expected_loss(
    spark, source, warehouse, remaining_by_plan, configure, group_limit
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", group_limit)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = []
    for plan, rows in remaining_by_plan.items():
        paying_customers = [
            (row["customer_id"], row["mrr"], row["p"]) for row in rows if row["mrr"] > 0
        ]
        paying_customers.sort(key=lambda row: (-row[1] * row[2], row[0]))
        for rank, (key, mrr, p) in enumerate(paying_customers[:100], start=1):
            expected.append(
                (
                    plan,
                    rank,
                    key,
                    mrr,
                    p,
                    mrr * p,
                    *expected_assessment(p)[2:],
                    len(paying_customers),
                )
            )
    assert_rows_equal(portfolio.retention_worklist(spark, source, warehouse), expected)


@pytest.fixture(scope="module")
def expected_backtest(source, customers):
    labels_sql = f"""FROM ({render_statement("accepted_records")})
                   WHERE target_table = '{LABELS}' ORDER BY batch_no, record_id"""
    latest_labels = query_records_by_key(source, labels_sql, "id_cliente")
    outcomes = [
        (row["p"], latest_labels[key]["churn_status"])
        for key, row in customers.items()
        if row["churn_status"] != 1
        and key in latest_labels
        and latest_labels[key]["churn_status"] in (0, 1)
    ]
    expected = []
    totals = (len(outcomes), sum(label for _, label in outcomes))
    for band in BANDS:
        band_rows = [(p, label) for p, label in outcomes if BANDS[level(p)] == band]
        means = mean_or_none([100 * y for _, y in band_rows]), mean_or_none(
            [p for p, _ in band_rows]
        )
        expected.append(
            (band, len(band_rows), sum(y for _, y in band_rows), *means, *totals)
        )
    return expected


def test_backtest_uses_latest_delivered_label_per_customer(
    spark, source, warehouse, expected_backtest
):
    assert_rows_equal(
        follow_up.score_backtest(spark, source, warehouse), expected_backtest
    )


def test_band_changes_and_backtest_are_reproducible_after_refresh_and_retraining(
    spark, source, target, forest, customers, expected_backtest
):
    refresh_sql = render_statement("kpi_incremental_refresh", DEFAULT_REFRESH_DATE)
    old_scores = {key: row["p"] for key, row in customers.items()}
    new_scores = {
        k: forest.probability(r)
        for k, r in query_records_by_key(source, refresh_sql, "customer_id").items()
    }
    expected = []
    for key in old_scores | new_scores:
        score_pair = old_scores.get(key), new_scores.get(key)
        presence = (
            "gone" if key not in new_scores else "both" if key in old_scores else "new"
        )
        bands = [None if p is None else BANDS[level(p)] for p in score_pair]
        escalated = presence == "both" and level(new_scores[key]) > level(
            old_scores[key]
        )
        expected.append((key, presence, *score_pair, *bands, escalated))
    assert {row[1] for row in expected} == {"both", "new", "gone"}
    assert_rows_equal(follow_up.risk_band_changes(spark, source, target), expected)
    assert_rows_equal(
        follow_up.score_backtest(spark, source, target), expected_backtest
    )

    kpi_incremental_refresh(spark, source, target)
    train_on_published_mart(spark, target, Boosting(trees=2))
    assert_rows_equal(follow_up.risk_band_changes(spark, source, target), expected)
    for as_of in (DEFAULT_REFRESH_DATE, DEFAULT_AS_OF):
        portfolio.portfolio_scoring(spark, source, target, as_of)
        assert_rows_equal(
            follow_up.score_backtest(spark, source, target), expected_backtest
        )


def test_first_backtest_after_refresh_does_not_leak_future_labels(
    spark, source, target, expected_backtest
):
    kpi_incremental_refresh(spark, source, target)
    assert_rows_equal(
        follow_up.score_backtest(spark, source, target), expected_backtest
    )
    assert read_published_mart(spark, target).as_of == DEFAULT_REFRESH_DATE


def test_mart_with_mismatched_source_or_date_is_not_scored(
    spark, source, awkward, target
):
    churn_model_train(
        spark, awkward, target, settings=Boosting(trees=2, min_leaf_rows=2)
    )
    with pytest.raises(SourceError, match=f"built from {awkward}, not from {source}"):
        portfolio.portfolio_scoring(spark, source, target)
    forest = ReferenceEnsemble(read_tree_nodes(spark, target).collect(), 0.04)
    mart = query_records_by_key(
        awkward,
        render_statement("fct_customer_kpis", DEFAULT_REFRESH_DATE),
        "customer_id",
    )
    scores_df = portfolio.portfolio_scoring(
        spark, awkward, target, DEFAULT_REFRESH_DATE
    )
    expected = [(key, forest.probability(row)) for key, row in mart.items()]
    assert_rows_equal(scores_df.select("customer_id", "churn_probability"), expected)
    assert read_published_mart(spark, target).as_of == DEFAULT_AS_OF


@pytest.mark.parametrize("tables", ["source", "awkward"])
def test_scenarios_are_scored_or_quarantined_with_original_values(
    request, spark, warehouse, forest, tables
):
    source_dir = request.getfixturevalue(tables)
    results = expected_scenario_results(source_dir, forest)
    expected_scores = [
        (key, *scores) for key, accepted, _, *scores in results if accepted
    ]
    assert_rows_equal(
        scenarios.scenario_scoring(spark, source_dir, warehouse), expected_scores
    )
    raw_scenarios = query_records_by_key(source_dir, f"FROM {SCENARIOS}", "scenario_id")
    expected_rejected = [
        (key, reason, raw_scenarios[key]["total_logins"])
        for key, _, reason, *_ in results
        if reason
    ]
    rejected_df = Table(spark, warehouse, scenarios.REJECTED_SCENARIOS).read()
    assert_rows_equal(
        rejected_df.select("scenario_id", "reason", "total_logins"), expected_rejected
    )


@pytest.mark.parametrize("tables", ["source", "awkward"])
def test_what_if_falls_back_to_actual_values_for_nulls(
    request, spark, warehouse, forest, customers, tables
):
    source_dir = request.getfixturevalue(tables)
    validation_results = query_records_by_key(
        source_dir, render_statement("scenario_validation"), "scenario_id"
    )
    expected = []
    for key, row in query_records_by_key(
        source_dir, f"FROM {SCENARIOS}", "scenario_id"
    ).items():
        if validation_results[key]["accepted"] and (
            customer := customers.get(row["customer_id"])
        ):
            overrides = {
                n: row[n]
                for n in MODEL_FEATURES
                if row[n] not in (None, customer[n] or 0)
            }
            old_score = customer["p"]
            new_score = forest.probability(customer | overrides)
            bands = BANDS[level(old_score)], BANDS[level(new_score)]
            expected.append(
                (
                    key,
                    row["customer_id"],
                    len(overrides),
                    old_score,
                    new_score,
                    new_score - old_score,
                    *bands,
                )
            )
    assert expected
    model, mart = portfolio.load_model_and_mart(
        spark, warehouse, warehouse, DEFAULT_AS_OF
    )
    assert_rows_equal(
        scenarios.score_what_if(model, read_source(spark, source_dir, SCENARIOS), mart),
        expected,
    )


def test_stream_scores_scenarios_from_single_file(spark, source, warehouse, forest):
    assert_rows_equal(
        stream_scenario_scoring(spark, source, warehouse),
        expected_scenario_results(source, forest),
    )


def test_stream_scores_exactly_once_with_same_model_across_restarts(
    spark, awkward, tmp_path, target, deep_model
):
    requests = make_edge_case_rows()[SCENARIOS]
    source = str(tmp_path / "in")
    forest = ReferenceEnsemble(read_tree_nodes(spark, target).collect(), 0.5)
    for parts in ([0], [1, 2], []):
        for part in parts:
            add_file(source, SCENARIOS, requests[part::3])
        result_df = score_scenario_stream(
            spark, source, target, Pace(files_per_batch=1)
        )
        churn_model_train(spark, awkward, target, settings=Boosting(trees=1))
    assert_rows_equal(result_df, expected_scenario_results(source, forest))


def test_feature_contributions_sum_to_customer_score(
    spark, source, warehouse, customers
):
    contributions_pdf = explanations.score_explanations(
        spark, source, warehouse
    ).toPandas()
    assert len(contributions_pdf) == len(customers) * len(MODEL_FEATURES)
    for key, group in contributions_pdf.sort_values("position").groupby("customer_id"):
        log_odds = group.base_log_odds.iloc[0] + group.contribution.sum()
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(customers[key]["p"])
        assert np.allclose(group.churn_probability, customers[key]["p"])
        assert list(group.value) == [
            customers[key][name] or 0 for name in group.feature
        ]
        assert group.contribution.is_monotonic_decreasing


def test_contributions_sum_to_score_with_categorical_feature(spark, warehouse, target):
    mart_df = read_mart(spark, warehouse)
    features = ["total_logins", "plan"]
    examples = Examples.of(
        build_training_frame(mart_df.where("plan <> 'undefined'"), features)
    )
    model = fit_model(
        examples, Boosting(trees=3, learning_rate=0.5, max_depth=4), features
    )
    save_model(spark, model, target)
    contributions_pdf = explanations.explain(
        model, read_tree_nodes(spark, target).collect(), mart_df
    ).toPandas()
    log_odds = (
        contributions_pdf.groupby("customer_id").contribution.transform("sum")
        + contributions_pdf.base_log_odds
    )
    assert np.allclose(1 / (1 + np.exp(-log_odds)), contributions_pdf.churn_probability)
    plan_pdf = contributions_pdf[contributions_pdf.feature == "plan"]
    assert plan_pdf.value.isna().all() and plan_pdf.contribution.abs().max() > 0.1


def test_contributions_match_brute_force_shapley_values(
    spark, warehouse, target, deep_model
):
    nodes = read_tree_nodes(spark, target).collect()
    mart_df = read_mart(spark, warehouse).orderBy("mrr")
    forest = ReferenceEnsemble(nodes, 0.5)
    n = len(MODEL_FEATURES)
    sample_df = spark.createDataFrame(mart_df.collect()[::300], mart_df.schema)
    coalitions = [
        frozenset(c)
        for size in range(n + 1)
        for c in combinations(MODEL_FEATURES, size)
    ]
    expected = []
    for row in sample_df.collect():
        log_odds = {
            c: forest.log_odds({name: row[name] for name in c}) for c in coalitions
        }
        for name in MODEL_FEATURES:
            weighted_marginals = (
                (log_odds[coalition | {name}] - log_odds[coalition])
                / (n * math.comb(n - 1, len(coalition)))
                for coalition in coalitions
                if name not in coalition
            )
            expected.append((row.customer_id, name, sum(weighted_marginals)))
    actual_df = explanations.explain(deep_model, nodes, sample_df)
    assert_rows_equal(
        actual_df.select("customer_id", "feature", "contribution"), expected
    )
