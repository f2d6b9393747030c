"""Customer inactivity alerts, updated or retracted when late-arriving logs invalidate them.

Spark's state store holds each customer's distinct active dates, so state size is bounded by the
number of days, regardless of log volume. Each micro-batch emits dates only for the customers in it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.dates import days_between
from holdfast.operators.reshape import create_empty_df
from holdfast.plans.staging import clean_usage, stg_customers
from holdfast.sources.schemas import USAGE
from holdfast.sources.scratch import job_folder, scratch_copy
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    ChangeLog,
    MicroBatch,
    Pace,
    checkpoint_path,
    for_each_batch,
    pin_parameters,
    read_stream,
)

ALERTS = "inactivity_alerts"

_ALERT_KEY = ["customer_id", "last_active"]
_ALERT_SCHEMA = """
    customer_id string, last_active date, resumed_on date, silent_days bigint, withdrawn boolean
"""


def find_inactivity_gaps(
    activity: DataFrame, as_of: date, max_quiet_days: int
) -> DataFrame:
    """Find gaps longer than ``max_quiet_days`` in sorted ``days``; the last may be ongoing."""
    days = F.col("days")
    gaps = F.arrays_zip(days, F.slice(days, 2, F.size(days)))
    inactive_days = days_between("last_active", F.coalesce("resumed_on", F.lit(as_of)))
    return (
        activity.select(
            "customer_id", F.inline(gaps).alias("last_active", "resumed_on")
        )
        .withColumn("silent_days", inactive_days)
        .where(F.col("silent_days") > max_quiet_days)
    )


def _filter_active_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.where(~F.col("withdrawn")).drop("withdrawn")


def _diff_alerts(existing: DataFrame, detected: DataFrame) -> DataFrame:
    """Return the upserts and retractions that bring ``existing`` alerts in line with ``detected``."""
    before = existing.select(
        *_ALERT_KEY, F.struct("resumed_on", "silent_days").alias("before")
    )
    return (
        detected.join(before, _ALERT_KEY, "full")
        .where(~F.col("before").eqNullSafe(F.struct("resumed_on", "silent_days")))
        .select(*detected.columns, F.col("silent_days").isNull().alias("withdrawn"))
    )


def stream_inactivity_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    max_quiet_days: int = 30,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert for each usage gap over ``max_quiet_days``, and return the active alerts.

    An alert invalidated by a late-arriving log stays in the table marked as ``withdrawn``, so
    anyone who acted on it can see the retraction.
    """
    target = job_folder(spark, target)
    checkpoint = checkpoint_path(target, ALERTS)
    pin_parameters(spark, checkpoint, as_of=as_of, max_quiet_days=max_quiet_days)
    alerts = ChangeLog(
        create_empty_df(spark, _ALERT_SCHEMA), _ALERT_KEY, target, ALERTS
    )
    customers = stg_customers(spark, source).select("customer_id")

    def update_alerts(batch: MicroBatch) -> None:
        with scratch_copy(batch.rows) as batch_df:
            detected = find_inactivity_gaps(
                batch_df.join(customers, "customer_id"), as_of, max_quiet_days
            )
            existing = _filter_active_alerts(
                alerts.current(among=batch_df.select("customer_id"))
            )
            alerts.write(
                batch,
                _diff_alerts(
                    existing.limit(0) if batch.is_first else existing, detected
                ),
            )

    usage = clean_usage(read_stream(spark, source, USAGE, pace)).where(
        F.col("log_date") <= as_of
    )
    activity = usage.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("log_date")).alias("days")
    )
    for_each_batch(activity, update_alerts, checkpoint, pace)
    return _filter_active_alerts(alerts.settle())
