"""Incremental mart refresh from new batches, without rescanning the usage history.

State tables stored alongside the mart hold the latest version of each customer and label,
deduplicated tickets, and usage aggregated per customer and feature. A refresh merges new records
into these tables and rebuilds the mart from them. Every mart row is rewritten, because tenure and
recency metrics change with the as-of date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast import DEFAULT_AS_OF
from holdfast.ingest.backlog import Sink, IngestState, take_in
from holdfast.ingest.merges import DEDUP_STRATEGIES
from holdfast.ingest.records import get_accepted_rows
from holdfast.operators.concurrency import run_concurrently
from holdfast.plans import staging
from holdfast.plans.mart import (
    build_mart,
    combine_summaries,
    mart_table,
    publish_mart,
    require_matching_source,
    summarise_usage,
)
from holdfast.sources.inputs import (
    VERSION_COLUMNS,
    RawTables,
    has_table,
    read_raw,
    read_source,
)
from holdfast.sources.schemas import CUSTOMERS, LABELS, LANDING, TICKETS, USAGE
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import MissingTableError, Table

# Date of the last nightly batch after the default as-of date.
DEFAULT_REFRESH_DATE = date(2024, 2, 20)


class MartState:
    """The four state tables needed to build the mart for any as-of date."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.folder = state_dir = f"{warehouse}/refresh_state"
        self.spark = spark
        self.customers = Table(spark, state_dir, "customers")
        self.labels = Table(spark, state_dir, "labels")
        self.tickets = Table(spark, state_dir, "tickets")
        self.usage = Table(spark, state_dir, "usage_summary")

    def reset(self, raw: RawTables) -> None:
        """Rebuild all state tables from the full raw tables."""
        run_concurrently(
            self.spark,
            lambda: self.usage.replace(summarise_usage(staging.clean_usage(raw.usage))),
            lambda: self.tickets.replace(staging.earliest_copies(raw.tickets)),
            lambda: self.customers.replace(raw.customers),
            lambda: self.labels.replace(raw.labels),
        )

    def mart(self, as_of: date) -> DataFrame:
        customers = staging.clean_customers(self.customers.read())
        labels = staging.clean_labels(self.labels.read())
        tickets = self.tickets.read().select(staging.ticket_columns())
        return build_mart(customers, tickets, self.usage.read(), labels, as_of)


def is_refreshable(spark: SparkSession, warehouse: str) -> bool:
    """Return whether the published mart was built from the warehouse's refresh state."""
    return "batches" in mart_table(spark, warehouse).notes


def publish_refreshable_mart(
    spark: SparkSession, source: str, warehouse: str, as_of: date
) -> DataFrame:
    """Publish a full build of the mart and persist the state for :func:`refresh_mart`."""
    state = MartState(spark, warehouse)
    state.reset(read_raw(spark, source))
    return publish_mart(state.mart(as_of), warehouse, as_of, source, batches=[])


def make_refreshable(
    spark: SparkSession, source: str, warehouse: str, as_of: date
) -> None:
    """Publish a refreshable mart if none exists; raise if the existing one has another source.

    The source check is skipped when ``source`` contains only landing batches.
    """
    if not is_refreshable(spark, warehouse):
        publish_refreshable_mart(spark, source, warehouse, as_of)
    elif has_table(spark, source, CUSTOMERS):
        require_matching_source(spark, source, warehouse)


def refresh_mart(landing: DataFrame, warehouse: str, as_of: date) -> DataFrame:
    """Ingest new records from ``landing`` and publish the mart for ``as_of``.

    Each state table tracks its own applied batches, so an interrupted refresh is safe to rerun.
    """
    spark = landing.sparkSession
    if not is_refreshable(spark, warehouse):
        raise MissingTableError(
            f"{warehouse} holds no mart that was published for refreshing"
        )
    state = MartState(spark, warehouse)

    def make_sink(table: Table, table_name: str) -> Sink:
        def merge_records(validated: DataFrame, ingest_state: IngestState) -> None:
            accepted = get_accepted_rows(validated, table_name, *VERSION_COLUMNS)
            if table_name == USAGE:
                summaries = summarise_usage(staging.clean_usage(accepted))
                table.merge(summaries, combine_summaries, batches=ingest_state)
            else:
                table.merge(
                    accepted, DEDUP_STRATEGIES[table_name], batches=ingest_state
                )

        return Sink(table.notes.get("batches", {}), merge_records)

    tables = state.usage, state.tickets, state.customers, state.labels
    take_in(
        landing,
        map(make_sink, tables, (USAGE, TICKETS, CUSTOMERS, LABELS)),
        state.folder,
    )
    source = mart_table(spark, warehouse).notes["source"]
    metadata = state.usage.notes
    return publish_mart(
        state.mart(as_of),
        warehouse,
        as_of,
        source,
        batches=[*metadata.get("batches", ())],
    )


def kpi_incremental_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_REFRESH_DATE,
    start_as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally apply new batches to the published mart. The result matches a full rebuild.

    If ``target`` has no refreshable mart, one is first built from the raw tables in ``source``
    as of ``start_as_of``.
    """
    target = job_folder(spark, target)
    make_refreshable(spark, source, target, start_as_of)
    return refresh_mart(read_source(spark, source, LANDING), target, as_of)
