"""Score monitoring using later batches: risk band changes and backtests against actual churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.labels import is_churned, is_labelled
from holdfast.functions.numbers import percent
from holdfast.functions.risk import BAND_NAMES, risk_band, risk_level
from holdfast.ingest.records import get_delivered_rows
from holdfast.ml.model import PROBABILITY, ChurnModel
from holdfast.ml.training import get_point_in_time_model
from holdfast.operators.concurrency import run_concurrently
from holdfast.operators.reshape import explode_records
from holdfast.plans.mart import DatedMart, get_mart_as_of
from holdfast.plans.refresh import DEFAULT_REFRESH_DATE, make_refreshable, refresh_mart
from holdfast.plans.staging import clean_labels
from holdfast.scoring.portfolio import SCORES, assess_risk, publish_scores
from holdfast.sources.inputs import (
    VERSION_COLUMNS,
    has_table,
    latest_versions,
    read_source,
)
from holdfast.sources.schemas import CUSTOMERS, LABELS, LANDING
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import Table


def compare_risk(
    model: ChurnModel, mart_before: DataFrame, mart_after: DataFrame
) -> DataFrame:
    """Score two marts with the same model and compare each customer's churn risk."""

    def score_mart(mart: DataFrame, output_col: str) -> DataFrame:
        return model.score(mart, into=output_col).select("customer_id", output_col)

    old_prob = F.col("probability_before")
    new_prob = F.col("probability_after")
    presence = (
        F.when(old_prob.isNull(), "new")
        .when(new_prob.isNull(), "gone")
        .otherwise("both")
    )
    old_scores = score_mart(mart_before, "probability_before")
    new_scores = score_mart(mart_after, "probability_after")
    return old_scores.join(new_scores, "customer_id", "full").select(
        "customer_id",
        presence.alias("presence"),
        old_prob,
        new_prob,
        risk_band(old_prob).alias("band_before"),
        risk_band(new_prob).alias("band_after"),
        F.coalesce(risk_level(new_prob) > risk_level(old_prob), F.lit(False)).alias(
            "escalated"
        ),
    )


def backtest(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute churn counts and rates per risk band from the labels in ``outcomes``."""

    def build_band_metrics(band: str) -> dict:
        in_band = F.col("risk_band") == band
        n_customers = F.count_if(in_band)
        n_churned = F.count_if(in_band & is_churned())
        return {
            "risk_band": band,
            "n_customers": n_customers,
            "n_churned": n_churned,
            "churn_rate_pct": percent(n_churned, n_customers),
            "mean_probability": F.avg(F.when(in_band, F.col(PROBABILITY))),
        }

    labelled_scores = scores.join(outcomes.where(is_labelled()), "customer_id")
    return labelled_scores.agg(
        explode_records(map(build_band_metrics, BAND_NAMES)),
        F.count("*").alias("total_customers"),
        F.count_if(is_churned()).alias("total_churned"),
    )


def get_point_in_time_scores(
    spark: SparkSession, warehouse: str, mart: DatedMart
) -> DataFrame:
    """Return the scores published for ``mart``, or compute them with the point-in-time model.

    Published scores for that date that depend on later batches are neither used nor overwritten.
    """
    table = Table(spark, warehouse, SCORES)
    lineage = table.notes.get(mart.as_of.isoformat())
    if (
        lineage
        and lineage["mart"] == mart.version
        and tuple(lineage["vintage"]) <= mart.vintage
    ):
        return table.read_partitions([mart.as_of])
    model = get_point_in_time_model(spark, warehouse, mart)
    return (
        assess_risk(model, mart.rows)
        if lineage
        else publish_scores(model, mart, warehouse)
    )


def risk_band_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_REFRESH_DATE,
    start_as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the mart from new batches and flag customers who moved to a higher risk band.

    The baseline is the mart published as of ``start_as_of``, which is built first if ``target``
    has no refreshable mart. Both marts are scored with the baseline's point-in-time model, so the
    result is the same whether or not the refresh has already run.
    """
    warehouse = job_folder(spark, target)
    make_refreshable(spark, source, warehouse, start_as_of)
    raw_source = source if has_table(spark, source, CUSTOMERS) else warehouse
    mart_before = get_mart_as_of(
        spark, raw_source, warehouse, start_as_of, hindsight=False
    )
    model, mart_after = run_concurrently(
        spark,
        lambda: get_point_in_time_model(spark, warehouse, mart_before),
        lambda: refresh_mart(read_source(spark, source, LANDING), warehouse, as_of),
    )
    return compare_risk(model, mart_before.rows, mart_after)


def score_backtest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Backtest the risk bands published for ``as_of`` against labels from later batches.

    The cohort is the customers who had not churned in that date's mart, regardless of later
    refreshes or retraining.
    """
    warehouse = job_folder(spark, target)
    mart = get_mart_as_of(spark, source, warehouse, as_of, hindsight=False)
    scores = get_point_in_time_scores(spark, warehouse, mart)
    cohort_scores = scores.join(
        mart.rows.where(~is_churned()), "customer_id", "left_semi"
    )
    later_batches = read_source(spark, source, LANDING).where(
        ~F.col("batch_no").isin(*mart.batches)
    )
    outcomes = clean_labels(
        latest_versions(get_delivered_rows(later_batches, LABELS, *VERSION_COLUMNS))
    )
    return backtest(
        cohort_scores.select("customer_id", PROBABILITY, "risk_band"), outcomes
    )
