"""Merging of landing records into tables with one row per account or ticket.

Merged tables are stored alongside the append-only raw tables. Each row retains the values used to
rank it during deduplication, so batches can arrive out of order or be replayed. When a job's source
directory contains merged tables, the job reads them instead of the raw tables.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.ingest.records import get_accepted_rows, get_delivered_rows
from holdfast.operators.reshape import add_change_type, create_empty_df, union_by_name
from holdfast.plans.staging import clean_tickets, earliest_copies, ticket_columns
from holdfast.sources.inputs import (
    VERSION_COLUMNS,
    RawTables,
    latest_versions,
    merged_table,
    read_source,
)
from holdfast.sources.schemas import CUSTOMERS, LABELS, LANDING, SCHEMAS, TICKETS
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import Table, export

STAGED_TICKETS = "stg_tickets"

# The function that deduplicates each raw table to one row per key.
DEDUP_STRATEGIES = {
    CUSTOMERS: latest_versions,
    LABELS: latest_versions,
    TICKETS: earliest_copies,
}


def get_merge_targets(spark: SparkSession, target: str) -> dict[str, Table]:
    """Return the merged tables a load must update; tickets only after :func:`ticket_merge`."""
    tables = {name: merged_table(spark, target, name) for name in DEDUP_STRATEGIES}
    return {
        name: table
        for name, table in tables.items()
        if name != TICKETS or table.exists()
    }


def restage_tickets(spark: SparkSession, target: str) -> None:
    """Refresh the staged tickets published by :func:`ticket_merge` after a load."""
    if table := get_merge_targets(spark, target).get(TICKETS):
        export(clean_tickets(table.read()), target, STAGED_TICKETS)


def to_unversioned_rows(raw_df: DataFrame) -> DataFrame:
    """Add null version columns to raw seed rows so that they match the merged table schema."""
    return union_by_name(
        [
            raw_df,
            create_empty_df(raw_df.sparkSession, SCHEMAS[LANDING]).select(
                *VERSION_COLUMNS
            ),
        ]
    )


def apply_deliveries(raw_tables: RawTables, validated_df: DataFrame) -> RawTables:
    """Apply valid records to ``raw_tables``: append usage and tickets, upsert the other tables."""

    def apply_to_table(name: str, existing_df: DataFrame) -> DataFrame:
        df = union_by_name(
            [existing_df, get_accepted_rows(validated_df, name, *VERSION_COLUMNS)]
        )
        return (latest_versions(df) if name in (CUSTOMERS, LABELS) else df).drop(
            *VERSION_COLUMNS
        )

    return RawTables(
        *(apply_to_table(name, df) for name, df in raw_tables.by_name().items())
    )


def _merge_deliveries(
    spark: SparkSession, source: str, target: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the table before and after merging records, seeding it from ``source`` if needed."""
    table = merged_table(spark, target, name)
    deduplicate = DEDUP_STRATEGIES[name]
    if not table.notes.get("seeded"):
        loaded_df = Table(spark, target, name).read_or_empty(SCHEMAS[name])
        seed_dfs = [
            read_source(spark, source, name),
            *([loaded_df] if name == TICKETS else []),
        ]
        table.merge(
            to_unversioned_rows(union_by_name(seed_dfs)), deduplicate, seeded=True
        )
    before_df = deduplicate(table.read())
    updates_df = get_delivered_rows(
        read_source(spark, source, LANDING), name, *VERSION_COLUMNS
    )
    return before_df, table.merge(updates_df, deduplicate)


def customer_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each raw customer and label each row with its change type.

    The merged table under ``target`` is seeded from ``source``, which is also the baseline for the
    ``change`` column.
    """
    _, after_df = _merge_deliveries(spark, source, job_folder(spark, target), CUSTOMERS)
    return add_change_type(
        after_df.drop(*VERSION_COLUMNS),
        read_source(spark, source, CUSTOMERS),
        "id_cliente",
    )


def ticket_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge landing tickets into the published staging table and label each row's change type.

    The merged table under ``target`` is seeded with the tickets in ``source``.
    """
    target = job_folder(spark, target)
    snapshots = _merge_deliveries(spark, source, target, TICKETS)
    before_df, after_df = (df.select(ticket_columns()) for df in snapshots)
    export(after_df, target, STAGED_TICKETS)
    return add_change_type(after_df, before_df, "ticket_id")
