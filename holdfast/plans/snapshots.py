"""Point-in-time KPI snapshots, using only tickets and logs dated on or before each snapshot.

Computing many dates costs about the same as computing one. Each event is assigned to the first
snapshot that includes it, and a running total per customer carries it forward. Events are
pre-aggregated to a few delta rows per customer and snapshot, regardless of event volume.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.dates import month_ends
from holdfast.functions.numbers import safe_divide
from holdfast.operators.reshape import explode_records, explode_literals, union_by_name
from holdfast.plans import staging
from holdfast.plans.mart import (
    RECENT_DAYS,
    USAGE_SUMMARY_KEY,
    is_critical,
    is_financial,
    kpi_columns,
    summarise_usage,
)
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import Table

SNAPSHOTS = "kpi_snapshots"

_SNAPSHOT_KEY = ("customer_id", "as_of")


def _first_snapshot_date(event_date: Column, dates: Sequence[date]) -> Column:
    return F.coalesce(*(F.when(event_date <= as_of, as_of) for as_of in dates))


def _build_ticket_deltas(tickets: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute per-snapshot deltas as tickets are opened and as they leave the recency window."""
    opened_at = F.col("opened_at")
    is_new = F.col("appears")
    events = [
        {"as_of": _first_snapshot_date(opened_at, dates), "appears": True},
        {
            "as_of": _first_snapshot_date(
                F.date_add(opened_at, RECENT_DAYS + 1), dates
            ),
            "appears": False,
        },
    ]
    return (
        tickets.where(opened_at <= dates[-1])
        .select(
            "customer_id",
            opened_at,
            is_critical().alias("critical"),
            explode_records(events),
        )
        .where(F.col("as_of").isNotNull())
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            F.count_if(is_new).alias("total_tickets"),
            F.count_if(is_new & F.col("critical")).alias("total_critical_bug_tickets"),
            (F.count_if(is_new) - F.count_if(~is_new)).alias("total_tickets_last_30d"),
            F.max(F.when(is_new, opened_at)).alias("last_ticket_date"),
        )
    )


def _build_usage_deltas(usage: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute per-snapshot deltas for usage volume by log date, and for features by first use."""
    log_date = F.col("log_date")
    usage = usage.where(log_date <= dates[-1])
    volume_deltas = summarise_usage(
        usage.withColumn("as_of", _first_snapshot_date(log_date, dates)), _SNAPSHOT_KEY
    )
    feature_deltas = (
        usage.where(F.col("feature_used").isNotNull())
        .groupBy(*USAGE_SUMMARY_KEY)
        .agg(_first_snapshot_date(F.min(log_date), dates).alias("as_of"))
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("distinct_features_used"),
            F.max(is_financial().cast("bigint")).alias("used_financial_features_flag"),
        )
    )
    column_renames = {
        "n_logs": "total_logins",
        "minutes": "total_minutes_on_platform",
        "last_used": "last_login_date",
    }
    return union_by_name(
        [volume_deltas.withColumnsRenamed(column_renames), feature_deltas]
    )


def build_snapshots(
    customers: DataFrame, tickets: DataFrame, usage: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Compute the mart's KPIs for each date and each staged customer under contract by that date.

    Undated tickets and logs are excluded, as is the churn label, which has no date.
    """
    dates = sorted(set(dates))
    as_of = F.col("as_of")
    date_spine = customers.select(
        "customer_id",
        "plan",
        "mrr",
        "contract_date",
        explode_literals(dates).alias("as_of"),
    ).where(F.col("contract_date") <= as_of)
    spine_with_deltas = union_by_name(
        [
            date_spine,
            _build_ticket_deltas(tickets, dates),
            _build_usage_deltas(usage, dates),
        ]
    )

    sum_cols = (
        "total_tickets",
        "total_critical_bug_tickets",
        "total_tickets_last_30d",
        "total_logins",
        "n_timed",
        "total_minutes_on_platform",
        "distinct_features_used",
    )
    max_cols = ("last_ticket_date", "last_login_date", "used_financial_features_flag")
    # Delta rows have a null contract date, so they sort before the spine row of the same snapshot.
    cumulative_window = (
        Window.partitionBy("customer_id")
        .orderBy(as_of, F.asc_nulls_first("contract_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_metrics = {
        name: F.sum(name).over(cumulative_window) for name in sum_cols
    }
    cumulative_metrics |= {
        name: F.max(name).over(cumulative_window) for name in max_cols
    }
    ratio_metrics = {
        "critical_ticket_ratio": safe_divide(
            "total_critical_bug_tickets", "total_tickets"
        ),
        "avg_minutes_per_session": safe_divide("total_minutes_on_platform", "n_timed"),
    }
    return (
        spine_with_deltas.withColumns(cumulative_metrics)
        .where(F.col("contract_date").isNotNull())
        .withColumns(ratio_metrics)
        .select(as_of, "customer_id", "plan", "mrr", *kpi_columns(as_of))
    )


def build_snapshot_view(
    spark: SparkSession, source: str, dates: Iterable[date]
) -> DataFrame:
    """Build snapshots from the raw tables in ``source`` without publishing them."""
    return build_snapshots(
        staging.stg_customers(spark, source),
        staging.stg_tickets(spark, source),
        staging.stg_usage(spark, source),
        dates,
    )


def write_snapshots(
    spark: SparkSession, source: str, target: str, dates: Sequence[date]
) -> None:
    """Write or overwrite the snapshot partitions for ``dates``, leaving the others unchanged."""
    table = Table(spark, target, SNAPSHOTS)
    all_dates = sorted(
        {*table.notes.get("dates", []), *(day.isoformat() for day in dates)}
    )
    table.replace_partitions(
        build_snapshot_view(spark, source, dates), "as_of", dates, dates=all_dates
    )


def kpi_snapshot_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """Backfill missing month-end snapshots up to ``as_of`` and return the full requested range."""
    target = job_folder(spark, target)
    table = Table(spark, target, SNAPSHOTS)
    dates = month_ends(as_of, months)
    existing_dates = table.notes.get("dates", [])
    if missing_dates := [day for day in dates if day.isoformat() not in existing_dates]:
        write_snapshots(spark, source, target, missing_dates)
    return table.read_partitions(dates)
