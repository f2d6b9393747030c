"""Streaming ingestion of landing records into the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.ingest.loading import get_destination_tables
from holdfast.ingest.merges import restage_tickets
from holdfast.ingest.records import DESTINATIONS, QUARANTINE, validate_records
from holdfast.operators.concurrency import map_concurrently
from holdfast.operators.reshape import create_category_df, union_by_name
from holdfast.sources.schemas import LANDING, SCHEMAS, id_column
from holdfast.sources.scratch import job_folder, scratch_copy
from holdfast.sources.tables import Table
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    checkpoint_path,
    deduplicate_stream,
    for_each_batch,
    read_stream,
)


def _route_batch(target: str, batch: MicroBatch) -> None:
    spark = batch.rows.sparkSession
    tables = get_destination_tables(spark, target)
    with scratch_copy(validate_records(batch.rows)) as validated_df:

        def write_to_table(table: Table) -> None:
            if not batch.is_in(table):
                write = table.replace if batch.is_first else table.append
                write(tables[table](validated_df), **batch.stamp)

        map_concurrently(spark, write_to_table, tables)


def count_destination_rows(spark: SparkSession, target: str) -> DataFrame:
    """Count the rows and distinct ids in each raw table and in the quarantine table."""

    def read_keys(destination: str) -> DataFrame:
        schema_name = LANDING if destination == QUARANTINE else destination
        df = Table(spark, target, destination).read_or_empty(SCHEMAS[schema_name])
        key = F.col(id_column(schema_name)).cast("string")
        return df.select(F.lit(destination).alias("destination"), key.alias("key"))

    return (
        union_by_name(
            [
                *map(read_keys, DESTINATIONS),
                create_category_df(spark, "destination", DESTINATIONS),
            ]
        )
        .groupBy("destination")
        .agg(F.count("key").alias("n_rows"), F.count_distinct("key").alias("n_keys"))
    )


def stream_raw_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write each incoming record exactly once, to its raw table or to the quarantine table.

    A new stream overwrites any existing data in the tables under ``target``.
    """
    target = job_folder(spark, target)
    records = deduplicate_stream(read_stream(spark, source, LANDING, pace), "record_id")
    for_each_batch(
        records, partial(_route_batch, target), checkpoint_path(target, LANDING), pace
    )
    restage_tickets(spark, target)
    return count_destination_rows(spark, target)
