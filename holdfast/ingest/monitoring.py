"""Monitoring of schema drift and arrival lag in landing records before they are loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import days_between, utc_date
from holdfast.functions.payloads import (
    is_object,
    json_type,
    object_fields,
    with_parsed_json,
)
from holdfast.functions.text import map_lookup
from holdfast.ingest.records import OK, validate_and_deduplicate
from holdfast.operators.ranking import discrete_quantile
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import LANDING, RAW_SCHEMAS, TICKETS, USAGE

# Each nightly batch contains the previous day's records.
ON_TIME_DAYS = 1


def landing_schema_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the top-level fields and JSON types observed in payloads to detect schema drift."""
    target_table = F.col("target_table")
    payload = F.col("payload")
    parsed = F.col("parsed")
    landing_df = read_source(spark, source, LANDING).where(
        target_table.isin(*RAW_SCHEMAS)
    )
    fields = F.when(is_object(parsed, payload), object_fields(parsed))
    field_types = F.map_entries(
        F.transform_values(fields, lambda _, value: json_type(value))
    )
    declared_cols = map_lookup(
        target_table, {table: schema.names for table, schema in RAW_SCHEMAS.items()}
    )
    return (
        with_parsed_json(landing_df, payload, "parsed")
        .select("record_id", target_table, "batch_no", field_types.alias("shape"))
        .distinct()
        .select(target_table, "batch_no", F.inline("shape").alias("field", "json_type"))
        .groupBy(target_table, "field", "json_type")
        .agg(
            F.count("*").alias("n_records"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .withColumn("declared", F.array_contains(declared_cols, F.col("field")))
    )


def arrival_lag_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the days from event date to arrival for valid usage logs and tickets, per batch.

    Percentiles are exact. They are computed from counts per day of lag, so the size of each window
    partition is bounded by the date range.
    """
    event_tables = [USAGE, TICKETS]
    landing_df = read_source(spark, source, LANDING).where(
        F.col("target_table").isin(event_tables)
    )
    batch_keys = ["target_table", "batch_no"]
    lag = F.col("value")
    n = F.col("n")
    lag_days = days_between(
        F.coalesce("data_log", "data_abertura"), utc_date("received_at")
    )
    lag_counts_df = (
        validate_and_deduplicate(landing_df, event_tables)
        .groupBy(*batch_keys, F.when(F.col("status") == OK, lag_days).alias("value"))
        .agg(F.count("*").alias("n"))
        .where(lag.isNotNull())
    )
    batch_window = Window.partitionBy(batch_keys)
    rank_cols = {
        "n_before": F.sum(n).over(batch_window.orderBy(lag)) - n,
        "n_total": F.sum(n).over(batch_window),
    }
    return (
        lag_counts_df.withColumns(rank_cols)
        .groupBy(batch_keys)
        .agg(
            F.sum(n).alias("n_records"),
            F.sum(F.when(lag > ON_TIME_DAYS, n).otherwise(0)).alias("n_late"),
            F.sum(F.when(lag < 0, n).otherwise(0)).alias("n_ahead"),
            discrete_quantile(1, 2).alias("median_lag"),
            discrete_quantile(99, 100).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
