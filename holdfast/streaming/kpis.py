"""Incremental updates of the customer KPI mart from streaming usage logs and tickets.

Spark's state store holds each customer's usage totals and each deduplicated ticket, and a
micro-batch emits only the rows it changed. These replace the affected metrics in the published
mart. They also go to change logs, so the mart can be built for another date without the raw files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.operators.concurrency import run_concurrently
from holdfast.operators.reshape import create_empty_df, update_from, union_by_name
from holdfast.plans import mart, staging
from holdfast.sources.schemas import TICKETS, USAGE
from holdfast.sources.scratch import job_folder, scratch_copy
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    ChangeLog,
    MicroBatch,
    Pace,
    checkpoint_path,
    for_each_batch,
    read_stream,
)


def _aggregate_running_state(logs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Aggregate staged logs by customer and raw tickets by ticket id.

    Log rows have nulls in the ticket columns and vice versa, so one aggregation handles both.
    """
    return (
        union_by_name([mart.logs_to_summaries(logs), tickets])
        .groupBy("customer_id", "id_chamado")
        .agg(
            *(F.sum(name).alias(name) for name in mart.SUMMARY_SUM_COLUMNS),
            F.max("last_used").alias("last_used"),
            F.collect_set("feature_used").alias("features"),
            F.min(F.struct(*staging.TICKET_PRECEDENCE)).alias("earliest"),
            F.collect_set("id_cliente").alias("named"),
        )
    )


def _usage_totals(state: DataFrame) -> DataFrame:
    columns = ["customer_id", *mart.SUMMARY_SUM_COLUMNS, "last_used", "features"]
    return state.dropna(subset="customer_id").select(columns)


def _totals_to_summaries(totals: DataFrame) -> DataFrame:
    """Explode totals to one summary per customer and feature, with sums on the first row only."""
    exploded = totals.select(
        "*", F.posexplode_outer("features").alias("index", "feature_used")
    )
    is_first = F.coalesce("index", F.lit(0)) == 0
    return exploded.withColumns(
        {name: F.when(is_first, F.col(name)) for name in mart.SUMMARY_SUM_COLUMNS}
    )


def _resolve_ticket_ownership(state: DataFrame) -> DataFrame:
    """Return each staged ticket once per customer in its raw records; ``owns`` flags the owner."""
    tickets = state.select(
        "id_chamado", "earliest.*", F.explode("named").alias("claimant")
    )
    is_owner = F.col("claimant").eqNullSafe(F.col("id_cliente"))
    ownership = tickets.withColumns({"owns": is_owner, "id_cliente": F.col("claimant")})
    return ownership.select(*staging.ticket_columns(), "owns")


class StreamingMart:
    """Maintains the published mart under ``target`` and its usage and ticket change logs."""

    def __init__(self, state: DataFrame, source: str, target: str, as_of: date):
        self.spark = state.sparkSession
        self.source = source
        self.target = target
        self.as_of = as_of
        self.table = mart.mart_table(self.spark, target)
        self.checkpoint = checkpoint_path(target, mart.MART)
        empty_state = create_empty_df(self.spark, state.schema)
        self.usage = ChangeLog(
            _usage_totals(empty_state),
            ["customer_id"],
            self.checkpoint,
            "usage_summary",
        )
        self.tickets = ChangeLog(
            _resolve_ticket_ownership(empty_state),
            ["customer_id", "ticket_id"],
            self.checkpoint,
            "tickets",
        )

    def take_in(self, batch: MicroBatch) -> None:
        """Apply a micro-batch of state changes. The rows hold totals, so replays are idempotent."""
        with scratch_copy(batch.rows) as changes:
            totals = _usage_totals(changes)
            ownership = _resolve_ticket_ownership(changes)
            run_concurrently(
                self.spark,
                lambda: self.usage.write(batch, totals),
                lambda: self.tickets.write(batch, ownership),
            )
            is_next_batch = self._shows(batch._replace(number=batch.number - 1).stamp)
            mart_df = (
                self._revised(totals, ownership) if is_next_batch else self._whole()
            )
            self._publish(mart_df, batch.stamp)

    def read(self) -> DataFrame:
        """Read the mart, rebuilding from the change logs if missing, stale or for another date."""
        batch_metadata = self.usage.table.notes
        if not batch_metadata or not self._shows(batch_metadata):
            self._publish(self._whole(), batch_metadata)
        return self.table.read()

    def _shows(self, batch_metadata: dict) -> bool:
        return {
            "as_of": self.as_of.isoformat(),
            **batch_metadata,
        }.items() <= self.table.notes.items()

    def _publish(self, mart_df: DataFrame, batch_metadata: dict) -> None:
        mart.publish_mart(
            mart_df, self.target, self.as_of, self.source, **batch_metadata
        )

    def _whole(self) -> DataFrame:
        return mart.build_mart(
            staging.stg_customers(self.spark, self.source),
            self.tickets.current().where("owns"),
            _totals_to_summaries(self.usage.current()),
            staging.stg_churn(self.spark, self.source),
            self.as_of,
        )

    def _revised(self, totals: DataFrame, ownership: DataFrame) -> DataFrame:
        """Return the updated mart, reading only the ticket change log and only if tickets changed."""
        as_of_col = F.lit(self.as_of)
        join_key = "customer_id"
        usage_metrics = mart.aggregate_usage_metrics(_totals_to_summaries(totals))
        mart_df = update_from(
            self.table.read(), usage_metrics, join_key, mart.usage_kpis(as_of_col)
        )
        if not ownership.isEmpty():
            affected_ids = ownership.select(join_key).distinct()
            ticket_metrics = mart.aggregate_ticket_metrics(
                self.tickets.current(affected_ids).where("owns"), as_of_col
            )
            ticket_updates = affected_ids.join(ticket_metrics, join_key, "left")
            mart_df = update_from(
                mart_df, ticket_updates, join_key, mart.ticket_kpis(as_of_col)
            )
        return mart_df.withColumns(
            mart.combined_kpis({name: F.col(name) for name in mart_df.columns})
        )


def stream_customer_kpis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Keep the published mart equal to a full build over all the logs and tickets seen so far.

    Customers and labels are not streamed and are assumed to be static.
    """
    logs = staging.clean_usage(read_stream(spark, source, USAGE, pace))
    state = _aggregate_running_state(logs, read_stream(spark, source, TICKETS, pace))
    streaming_mart = StreamingMart(state, source, job_folder(spark, target), as_of)
    for_each_batch(state, streaming_mart.take_in, streaming_mart.checkpoint, pace)
    return streaming_mart.read()
