"""Streaming deduplication of tickets whose records may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.staging import deduplicate_with_counts, ticket_columns
from holdfast.sources.schemas import TICKETS
from holdfast.sources.scratch import job_folder
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    sync_aggregate_to_table,
    read_stream,
)

CURRENT_TICKETS = "current_tickets"


def stream_ticket_dedup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one staged row per ticket, with its raw record count, as raw tickets arrive.

    Deduplication is a streaming aggregation, so only tickets with new records are written.
    """
    deduplicated = deduplicate_with_counts(read_stream(spark, source, TICKETS, pace))
    tickets = deduplicated.select(*ticket_columns(), "copies")
    return sync_aggregate_to_table(
        tickets, ["ticket_id"], job_folder(spark, target), CURRENT_TICKETS, pace
    )
