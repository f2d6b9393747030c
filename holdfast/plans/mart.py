"""Customer KPI mart: one wide row per staged customer, as of a given date.

Tickets and usage are aggregated to one row per customer before any join. Map-side partial
aggregation prevents skew, even when a single account produces a third of all logs.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.dates import days_between, days_since
from holdfast.functions.numbers import coalesce_zero, safe_divide
from holdfast.plans import staging
from holdfast.sources.inputs import RawTables, SourceError, is_catalog_source, read_raw
from holdfast.sources.scratch import job_folder, materialize
from holdfast.sources.tables import Table, export

log = logging.getLogger(__name__)

# The latest mart is exported to a plain folder for external tools; jobs read the versioned table.
MART = "fct_customer_kpis"
MART_VERSIONS = "kpi_versions"
MART_SCHEMA = """
    customer_id string, company_name string, plan string, mrr double, contract_date date,
    customer_tenure_days bigint, total_tickets bigint, total_critical_tickets bigint,
    tickets_last_30d bigint, critical_ticket_ratio double, total_logins bigint,
    total_minutes bigint, avg_session_minutes double, distinct_features_used bigint,
    used_financial_features_flag bigint, days_since_last_login bigint,
    days_since_last_ticket bigint, days_since_last_interaction bigint, tickets_per_login double,
    churn_status int
"""

# Criteria for critical and recent tickets, and keywords that identify financial product features.
CRITICAL_TYPE = "bug"
CRITICAL_PRIORITY = "Alta"
RECENT_DAYS = 30
FINANCIAL_FEATURES = ("financeiro", "nfe")

USAGE_SUMMARY_KEY = ("customer_id", "feature_used")
SUMMARY_SUM_COLUMNS = ("n_logs", "n_timed", "minutes")


class DatedMart(NamedTuple):
    """A mart with its as-of date, included ``batches`` and, if published, its ``version``."""

    rows: DataFrame
    as_of: date
    batches: tuple[int, ...] = ()
    version: int | None = None

    @property
    def vintage(self) -> tuple[int, str]:
        """Sort key for data freshness. A model inherits the vintage of its training mart."""
        return len(self.batches), self.as_of.isoformat()


def is_critical() -> Column:
    """Return whether a staged ticket is a high-priority bug."""
    return (F.col("ticket_type") == CRITICAL_TYPE) & (
        F.col("priority") == CRITICAL_PRIORITY
    )


def is_financial() -> Column:
    """Return whether ``feature_used`` is a financial product feature."""
    return reduce(or_, map(F.col("feature_used").contains, FINANCIAL_FEATURES))


def aggregate_ticket_metrics(
    tickets: DataFrame, as_of: Column, by: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Aggregate staged tickets into support metrics. Tickets after ``as_of`` count as recent."""
    is_recent = F.col("opened_at") >= F.date_sub(as_of, RECENT_DAYS)
    metrics = tickets.groupBy(*by).agg(
        F.count("ticket_id").alias("total_tickets"),
        F.count(F.when(is_critical(), F.col("ticket_id"))).alias(
            "total_critical_bug_tickets"
        ),
        F.count(F.when(is_recent, F.col("ticket_id"))).alias("total_tickets_last_30d"),
        F.max("opened_at").alias("last_ticket_date"),
    )
    critical_ratio = safe_divide("total_critical_bug_tickets", "total_tickets")
    return metrics.withColumn("critical_ticket_ratio", critical_ratio)


def logs_to_summaries(usage: DataFrame) -> DataFrame:
    """Add the usage summary columns to each staged log, without aggregating.

    Summaries per customer and feature are enough to compute all of the mart's usage metrics,
    including distinct features, and can be merged incrementally.
    """
    minutes = F.col("minutes_on_feature")
    counts = {"n_logs": F.lit(1), "n_timed": minutes.isNotNull().cast("int")}
    return usage.withColumns(
        counts | {"minutes": minutes, "last_used": F.col("log_date")}
    )


def combine_summaries(
    summaries: DataFrame, by: Sequence[str] = USAGE_SUMMARY_KEY
) -> DataFrame:
    """Merge usage summaries that share the grouping key ``by``."""
    sum_exprs = (F.sum(name).alias(name) for name in SUMMARY_SUM_COLUMNS)
    return summaries.groupBy(*by).agg(*sum_exprs, F.max("last_used").alias("last_used"))


def summarise_usage(
    usage: DataFrame, by: Sequence[str] = USAGE_SUMMARY_KEY
) -> DataFrame:
    """Aggregate staged logs to one summary row per grouping key ``by``."""
    return combine_summaries(logs_to_summaries(usage), by)


def aggregate_usage_metrics(summaries: DataFrame) -> DataFrame:
    """Aggregate usage summaries into one row of metrics per customer."""
    return summaries.groupBy("customer_id").agg(
        F.sum("n_logs").alias("total_logins"),
        F.sum("minutes").alias("total_minutes_on_platform"),
        safe_divide(F.sum("minutes"), F.sum("n_timed")).alias(
            "avg_minutes_per_session"
        ),
        F.count_distinct("feature_used").alias("distinct_features_used"),
        F.max("last_used").alias("last_login_date"),
        (F.count_if(is_financial()) > 0)
        .cast("bigint")
        .alias("used_financial_features_flag"),
    )


def ticket_kpis(as_of: Column) -> dict[str, Column]:
    """Return support KPI expressions, handling null metrics for customers with no tickets."""
    return {
        "total_tickets": coalesce_zero("total_tickets"),
        "total_critical_tickets": coalesce_zero("total_critical_bug_tickets"),
        "tickets_last_30d": coalesce_zero("total_tickets_last_30d"),
        "critical_ticket_ratio": coalesce_zero("critical_ticket_ratio"),
        "days_since_last_ticket": days_since("last_ticket_date", as_of),
    }


def usage_kpis(as_of: Column) -> dict[str, Column]:
    """Return usage KPI expressions, handling null metrics for customers with no usage."""
    return {
        "total_logins": coalesce_zero("total_logins"),
        "total_minutes": coalesce_zero("total_minutes_on_platform"),
        "avg_session_minutes": coalesce_zero("avg_minutes_per_session"),
        "distinct_features_used": coalesce_zero("distinct_features_used"),
        "used_financial_features_flag": coalesce_zero("used_financial_features_flag"),
        "days_since_last_login": days_since("last_login_date", as_of),
    }


def combined_kpis(kpis: Mapping[str, Column]) -> dict[str, Column]:
    """Return KPI expressions derived from both support and usage KPIs."""
    recency_cols = kpis["days_since_last_login"], kpis["days_since_last_ticket"]
    return {
        "days_since_last_interaction": F.least(*recency_cols),
        "tickets_per_login": safe_divide(kpis["total_tickets"], kpis["total_logins"]),
    }


def kpi_columns(as_of: Column) -> list[Column]:
    """Return KPI columns in schema order, for customers left-joined to ticket and usage metrics."""
    kpis = ticket_kpis(as_of) | usage_kpis(as_of)
    kpis |= combined_kpis(kpis) | {
        "customer_tenure_days": days_between("contract_date", as_of)
    }
    column_names = (field.split()[0] for field in MART_SCHEMA.split(","))
    return [kpis[name].alias(name) for name in column_names if name in kpis]


def build_mart(
    customers: DataFrame,
    tickets: DataFrame,
    usage_summaries: DataFrame,
    labels: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the mart from staged customers, tickets, labels and usage summaries."""
    as_of_col = F.lit(as_of)
    customer_cols = ["customer_id", "company_name", "plan", "mrr", "contract_date"]
    return (
        customers.join(
            aggregate_ticket_metrics(tickets, as_of_col), "customer_id", "left"
        )
        .join(aggregate_usage_metrics(usage_summaries), "customer_id", "left")
        .join(labels, "customer_id", "left")
        .select(*customer_cols, *kpi_columns(as_of_col), "churn_status")
    )


def build_mart_from_raw(raw: RawTables, as_of: date) -> DataFrame:
    """Stage the raw tables and build the mart in a single lazy plan."""
    return build_mart(
        staging.clean_customers(raw.customers),
        staging.clean_tickets(raw.tickets),
        logs_to_summaries(staging.clean_usage(raw.usage)),
        staging.clean_labels(raw.labels),
        as_of,
    )


def open_mart(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the current mart in ``source`` if it matches ``as_of``, else a view over raw tables.

    In the view, Spark prunes the usage and ticket scans when their metrics are unused.
    """
    table = mart_table(spark, source)
    if not is_catalog_source(source) and table.notes.get("as_of") == as_of.isoformat():
        return table.read()
    return build_mart_from_raw(read_raw(spark, source), as_of)


def open_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Like :func:`open_mart`, for jobs that only need the date-independent plan, MRR and label."""
    if not is_catalog_source(source) and mart_table(spark, source).exists():
        return read_mart(spark, source)
    return staging.read_customers_with_labels(spark, source)


def mart_table(spark: SparkSession, warehouse: str) -> Table:
    return Table(spark, warehouse, MART_VERSIONS)


def publish_mart(
    mart: DataFrame, warehouse: str, as_of: date, source: str | None = None, **notes
) -> DataFrame:
    """Replace the published mart, recording its as-of date and source."""
    lineage = {"as_of": as_of.isoformat(), "source": source and str(source).rstrip("/")}
    published = mart_table(mart.sparkSession, warehouse).replace(
        mart, **lineage, **notes
    )
    export(published, warehouse, MART, **lineage)
    return published


def read_mart(spark: SparkSession, warehouse: str) -> DataFrame:
    return mart_table(spark, warehouse).read()


def _get_included_batches(version: dict) -> tuple[int, ...]:
    """Return a mart's batch numbers, from ``batches`` (refresh) or ``includes`` (full build)."""
    metadata = version["notes"]
    return tuple(map(int, metadata.get("batches") or metadata.get("includes", ())))


def read_published_mart(
    spark: SparkSession, warehouse: str, version: dict | None = None
) -> DatedMart:
    """Read the given ``version`` of the published mart, defaulting to the latest."""
    table = mart_table(spark, warehouse)
    version = version or table.current()
    df = table.read(version)
    metadata = version["notes"]
    return DatedMart(
        df,
        date.fromisoformat(metadata["as_of"]),
        _get_included_batches(version),
        version["number"],
    )


def require_matching_source(spark: SparkSession, source: str, warehouse: str) -> None:
    """Raise if the mart was built from another source, unless ``source`` is the warehouse."""
    mart_source = mart_table(spark, warehouse).notes.get("source")
    if mart_source and str(source).rstrip("/") not in (
        mart_source,
        warehouse.rstrip("/"),
    ):
        raise SourceError(
            f"The mart in {warehouse} was built from {mart_source}, not from {source}; "
            "name that source, or rebuild the mart first"
        )


def get_mart_as_of(
    spark: SparkSession,
    source: str,
    warehouse: str,
    as_of: date,
    hindsight: bool = True,
) -> DatedMart:
    """Return the latest mart version published in ``warehouse`` for ``source`` and ``as_of``.

    With ``hindsight=False``, return the matching version with the fewest ingested batches. If no
    version matches, build one from the raw tables and publish it only if no mart exists yet.
    """
    table = mart_table(spark, warehouse)
    if not table.exists():
        publish_mart(
            build_mart_from_raw(read_raw(spark, source), as_of),
            warehouse,
            as_of,
            source,
        )
    require_matching_source(spark, source, warehouse)
    criteria = {"as_of": as_of.isoformat(), "source": table.notes["source"]}.items()
    versions = (
        version for version in table.history() if criteria <= version["notes"].items()
    )
    if not hindsight:
        versions = iter(
            sorted(versions, key=lambda version: len(_get_included_batches(version)))
        )
    if version := next(versions, None):
        return read_published_mart(spark, warehouse, version)
    log.warning(
        "%s holds no mart as of %s; deriving one from %s", warehouse, as_of, source
    )
    return DatedMart(
        materialize(build_mart_from_raw(read_raw(spark, source), as_of)), as_of
    )


def ticket_features(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute ticket counts, critical bug counts and recency per customer ID in the tickets."""
    return aggregate_ticket_metrics(staging.stg_tickets(spark, source), F.lit(as_of))


def usage_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute usage volume, feature adoption and recency per customer ID in the logs."""
    return aggregate_usage_metrics(logs_to_summaries(staging.stg_usage(spark, source)))


def fct_customer_kpis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the customer KPI mart, publish it under ``target`` and return the published rows."""
    mart = build_mart_from_raw(read_raw(spark, source), as_of)
    return publish_mart(mart, job_folder(spark, target), as_of, source)
