"""Streaming aggregates of usage logs: daily totals per feature and weekly defect counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.audit.defects import weekly_usage_defects
from holdfast.operators.reshape import create_empty_df, union_by_name
from holdfast.plans.staging import clean_usage
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import CUSTOMERS, USAGE
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import Table
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    checkpoint_path,
    deduplicate_stream,
    for_each_batch,
    sync_aggregate_to_table,
    pin_parameters,
    read_stream,
)

DAILY_USAGE = "daily_usage"
WEEKLY_DEFECTS = "weekly_usage_defects"


def stream_daily_usage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain log counts and minutes per day and feature, deduplicating logs by id."""
    group_keys = ["log_date", "feature_used"]
    logs = clean_usage(read_stream(spark, source, USAGE, pace)).dropna(
        subset="log_date"
    )
    daily_usage = (
        deduplicate_stream(logs.drop("customer_id"), "usage_log_id")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_logs"),
            F.sum("minutes_on_feature").alias("total_minutes"),
            F.max("minutes_on_feature").alias("max_minutes"),
        )
    )
    return sync_aggregate_to_table(
        daily_usage, group_keys, job_folder(spark, target), DAILY_USAGE, pace
    )


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count malformed ids, unknown customers and invalid values in incoming logs, by week.

    Each micro-batch is aggregated by week and merged into the table, which has one row per week.
    """
    target = job_folder(spark, target)
    table = Table(spark, target, WEEKLY_DEFECTS)
    customers = read_source(spark, source, CUSTOMERS)
    logs = read_stream(spark, source, USAGE, pace).drop("id_log")
    empty_counts = weekly_usage_defects(
        create_empty_df(spark, logs.schema), customers, as_of
    )

    def merge_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        counts = weekly_usage_defects(batch.rows, customers, as_of)
        if not batch.is_first:
            counts = (
                union_by_name([counts, table.read()])
                .groupBy("week_start")
                .sum()
                .toDF(*counts.columns)
            )
        table.replace(counts, **batch.stamp)

    checkpoint = checkpoint_path(target, WEEKLY_DEFECTS)
    pin_parameters(spark, checkpoint, as_of=as_of)
    for_each_batch(logs, merge_batch, checkpoint, pace)
    return table.read_or_empty(empty_counts.schema)
