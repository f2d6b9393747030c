"""Forecast which active customers will become inactive.

Unlike churn, inactivity has a known date. This allows point-in-time features that precede the
outcome, and out-of-time testing on months after the training period.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.dates import days_between, month_ends
from holdfast.functions.labels import LABEL
from holdfast.functions.text import map_lookup
from holdfast.ml.features import (
    MODEL_FEATURES,
    MissingClassError,
    fill_missing_features,
)
from holdfast.ml.metrics import compute_probability_metrics
from holdfast.ml.model import (
    DEFAULT_BOOSTING,
    PROBABILITY,
    Boosting,
    fit_model,
    save_model,
)
from holdfast.ml.splits import TEST, TRAIN, Examples
from holdfast.operators.concurrency import run_concurrently
from holdfast.operators.reshape import explode_literals
from holdfast.plans.snapshots import build_snapshot_view
from holdfast.plans.staging import stg_usage
from holdfast.sources.scratch import job_folder, materialize
from holdfast.sources.tables import Table, publish

INACTIVITY_MODEL = "inactivity_model"
FORECASTS = "inactivity_forecasts"
FORECAST_EVALUATION = "inactivity_evaluation"

FORECAST = "forecast"

# A customer is active if it has usage within this many days before the snapshot, and is labelled
# inactive if it has no usage within the same number of days after it.
INACTIVITY_HORIZON_DAYS = 30

_KEY = ["as_of", "customer_id"]


def split_months(as_of: date, months: int, test_months: int) -> dict[date, str]:
    """Assign month ends to the train, test and forecast splits in chronological order.

    Earlier month ends whose label window is still open on ``as_of`` are excluded, such as
    January's at the end of February.
    """
    *earlier, latest = month_ends(as_of, months)
    labelled_dates = [
        day for day in earlier if day + timedelta(days=INACTIVITY_HORIZON_DAYS) <= as_of
    ]
    n_train = len(labelled_dates) - test_months
    split_by_date = {
        day: TRAIN if index < n_train else TEST
        for index, day in enumerate(labelled_dates)
    }
    return split_by_date | {latest: FORECAST}


def _find_returning_customers(
    usage_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the (month end, customer) pairs with usage within the inactivity horizon.

    Only each customer's first usage date per month is needed to determine this.
    """
    log_date = F.col("log_date")
    return (
        usage_df.where(
            (log_date > min(snapshot_dates))
            & (
                log_date
                <= max(snapshot_dates) + timedelta(days=INACTIVITY_HORIZON_DAYS)
            )
        )
        .groupBy("customer_id", F.trunc(log_date, "month"))
        .agg(F.min(log_date).alias("first_use"))
        .withColumn("as_of", explode_literals(snapshot_dates))
        .where(days_between("as_of", "first_use").between(1, INACTIVITY_HORIZON_DAYS))
        .groupBy(_KEY)
        .agg(F.min("first_use").alias("next_use"))
    )


def build_inactivity_examples(
    snapshots_df: DataFrame, usage_df: DataFrame, split_by_date: Mapping[date, str]
) -> DataFrame:
    """Return active customers' month-end features, labelled by their subsequent inactivity."""
    active_df = snapshots_df.where(
        F.col("days_since_last_login") <= INACTIVITY_HORIZON_DAYS
    )
    split = map_lookup(F.col("as_of"), split_by_date)
    inactivity_label = F.when(split != FORECAST, F.isnull("next_use").cast("int"))
    return (
        fill_missing_features(active_df)
        .join(_find_returning_customers(usage_df, [*split_by_date]), _KEY, "left")
        .select(
            *_KEY,
            split.alias("split"),
            inactivity_label.alias("went_silent"),
            *MODEL_FEATURES,
        )
    )


def inactivity_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = 12,
    test_months: int = 2,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Predict the probability that a customer active at month end has no usage in the next 30 days.

    Writes the model, its metrics per test month and the forecast for the latest month end under
    ``target``. Forecast partitions for other dates and the churn model are left unchanged.
    """
    target, split_by_date = job_folder(spark, target), split_months(
        as_of, months, test_months
    )
    examples_df = build_inactivity_examples(
        build_snapshot_view(spark, source, split_by_date),
        stg_usage(spark, source),
        split_by_date,
    )
    # Treat inactivity as the churn label to reuse the training and metrics code.
    examples_df = materialize(examples_df).withColumnRenamed("went_silent", LABEL)
    train = Examples.of(examples_df.where(F.col("split") == TRAIN))
    if not all(train.sizes.values()):
        raise MissingClassError(
            "The forecast needs customers that fell silent and others that did not, but "
            f"{train.sizes[1]} of the {train.n_rows} in the training months fell silent"
        )
    model = fit_model(train, settings, key=_KEY)
    scored_df = model.score(examples_df).select(*_KEY, "split", LABEL, PROBABILITY)
    output_df = scored_df.withColumnsRenamed(
        {LABEL: "went_silent", PROBABILITY: "silence_probability"}
    )

    def publish_metrics() -> None:
        metrics_df = compute_probability_metrics(
            scored_df.where(F.col("split") == TEST), ["as_of"]
        )
        publish(
            metrics_df.withColumnRenamed("n_churned", "n_silent"),
            target,
            FORECAST_EVALUATION,
        )

    forecast_df = output_df.select(*_KEY, "silence_probability")
    run_concurrently(
        spark,
        publish_metrics,
        lambda: save_model(spark, model, target, INACTIVITY_MODEL),
        lambda: Table(spark, target, FORECASTS).replace_partitions(
            forecast_df, "as_of", [max(split_by_date)]
        ),
    )
    return output_df
