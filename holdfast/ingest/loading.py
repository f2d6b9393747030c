"""Loading of landing batches into the raw tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import total
from holdfast.ingest.backlog import Sink, IngestState, take_in
from holdfast.ingest.merges import get_merge_targets, restage_tickets
from holdfast.ingest.records import DESTINATIONS, OK, get_accepted_rows, rows_for
from holdfast.operators.reshape import create_empty_df, union_by_name
from holdfast.sources.inputs import (
    VERSION_COLUMNS,
    RawTables,
    SourceError,
    read_raw,
    read_source,
)
from holdfast.sources.schemas import LANDING, RAW_SCHEMAS, USAGE
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import Table

LOAD_LOG = "load_log"
_LOAD_LOG_SCHEMA = "batch_no int, target_table string, count bigint"


def get_destination_tables(
    spark: SparkSession, target: str
) -> dict[Table, Callable[[DataFrame], DataFrame]]:
    """Map each destination table to a function that selects its rows from validated records."""
    selectors = {
        Table(spark, target, n): partial(rows_for, destination=n) for n in DESTINATIONS
    }
    for name, table in get_merge_targets(spark, target).items():
        selectors[table] = lambda df, name=name: get_accepted_rows(
            df, name, *VERSION_COLUMNS
        )
    return selectors


def load_batches(landing_df: DataFrame, target: str, load_id: str) -> None:
    """Load ``landing_df`` into the four raw tables and the quarantine table under ``target``.

    The first batches of a ``load_id`` overwrite the tables, and later batches are appended.
    Rerunning with the same ID resumes the load: each table receives only its missing records, in a
    single write across all batches. A merged table that no load has written to keeps its rows.
    """
    spark = landing_df.sparkSession

    def create_sink(
        table: Table, select_rows: Callable[[DataFrame], DataFrame]
    ) -> Sink:
        metadata = table.notes
        is_resuming = (
            metadata["load"] == load_id
            if "load" in metadata
            else metadata.get("seeded")
        )
        write = table.append if is_resuming else table.replace
        return Sink(
            metadata.get("batches", {}) if is_resuming else {},
            lambda df, state: write(select_rows(df), load=load_id, batches=state),
        )

    def count_accepted_rows(validated_df: DataFrame) -> DataFrame:
        return (
            validated_df.where(F.col("status") == OK)
            .groupBy("batch_no", "target_table")
            .count()
        )

    selectors = get_destination_tables(spark, target) | {
        Table(spark, target, LOAD_LOG): count_accepted_rows
    }
    take_in(landing_df, [create_sink(*entry) for entry in selectors.items()], target)
    restage_tickets(spark, target)


def get_current_load_id(spark: SparkSession, target: str) -> str | None:
    """Return the load ID of the tables under ``target``, if any; raise if their IDs conflict."""
    ids = {
        Table(spark, target, name).notes.get("load")
        for name in (*DESTINATIONS, LOAD_LOG)
    }
    ids |= {
        table.notes.get("load") for table in get_merge_targets(spark, target).values()
    }
    load_ids = sorted(ids - {None})
    if len(load_ids) > 1:
        raise SourceError(
            f"{target} holds parts of the loads {load_ids}; finish the later one first"
        )
    return load_ids[0] if load_ids else None


def list_loaded_batches(spark: SparkSession, target: str) -> list[int]:
    """Return the sorted batch numbers that have been loaded into ``target``."""
    return sorted(map(int, Table(spark, target, LOAD_LOG).notes.get("batches", ())))


def read_loaded_tables(spark: SparkSession, target: str) -> RawTables:
    """Read the raw tables with the latest account and label versions; empty before any load."""
    if not list_loaded_batches(spark, target):
        return RawTables(
            *(create_empty_df(spark, schema) for schema in RAW_SCHEMAS.values())
        )
    return read_raw(spark, target)


def summarize_load(spark: SparkSession, target: str) -> DataFrame:
    """Return the number of rows loaded per batch and table, with a running total per table."""
    log_df = Table(spark, target, LOAD_LOG).read_or_empty(_LOAD_LOG_SCHEMA)
    counts_df = log_df.groupBy("batch_no", "target_table").agg(
        F.sum("count").alias("rows_loaded")
    )
    cumulative_window = Window.partitionBy("target_table").orderBy("batch_no")
    return counts_df.withColumn(
        "rows_total", F.sum("rows_loaded").over(cumulative_window)
    )


def append_late_usage(landing_df: DataFrame, target: str) -> DataFrame:
    """Append usage logs that have not been ingested yet and return the appended rows."""
    table = Table(landing_df.sparkSession, target, USAGE)
    metadata = table.notes
    appended_dfs = [table.read().limit(0)]

    def append_records(validated_df: DataFrame, state: IngestState) -> None:
        appended_dfs.append(
            table.append(get_accepted_rows(validated_df, USAGE), batches=state)
        )

    usage_df = landing_df.where(F.col("target_table") == USAGE)
    take_in(usage_df, [Sink(metadata.get("batches", {}), append_records)], target)
    return appended_dfs[-1]


def raw_batch_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through_batch: int | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the landing batches into the four raw tables and report the row counts.

    ``through_batch`` is the last batch to load. Rerunning from the same source resumes the load; a
    new ``load_id`` triggers a full reload.
    """
    target = job_folder(spark, target)
    landing_df = read_source(spark, source, LANDING)
    if through_batch is not None:
        landing_df = landing_df.where(F.col("batch_no") <= through_batch)
    load_batches(landing_df, target, load_id or str(source))
    return summarize_load(spark, target)


def late_usage_append(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append late-arriving usage logs as one extra batch and report monthly row count changes.

    The usage table under ``target`` is seeded from the one in ``source``. Retries are idempotent:
    records with already ingested IDs are skipped, and only new records are appended.
    """
    target = job_folder(spark, target)
    table = Table(spark, target, USAGE)
    before_df = (
        table.read()
        if table.exists()
        else table.replace(read_source(spark, source, USAGE))
    )
    appended_df = append_late_usage(read_source(spark, source, LANDING), target)
    dfs_by_metric = {
        "rows_before": before_df,
        "rows_appended": appended_df,
        "rows_after": table.read(),
    }
    daily_counts_df = union_by_name(
        df.groupBy("data_log").agg(F.count("*").alias(name))
        for name, df in dfs_by_metric.items()
    )
    month = F.trunc("data_log", "month").alias("month")
    return daily_counts_df.groupBy(month).agg(
        *(total(name).alias(name) for name in dfs_by_metric)
    )
