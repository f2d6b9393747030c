"""Helpers to read file streams, run streaming queries and write each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.numbers import bigint
from holdfast.operators.dedup import keep_first_per_key
from holdfast.operators.skew import lookup_join
from holdfast.sources.files import Location
from holdfast.sources.inputs import SourceError
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.tables import Table

# State grows with the number of distinct ids, so it is kept on disk rather than on the heap,
# unless the session config overrides these settings.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Number of micro-batches between compactions, which drop superseded rows from a change log.
REWRITE_EVERY = 100

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """The maximum files per micro-batch and the trigger interval, such as ``"5 minutes"``.

    If ``every`` is not set, the job processes all available files and then returns.
    """

    files_per_batch: int = 10_000
    every: str | None = None


AVAILABLE_NOW = Pace()


class MicroBatch(NamedTuple):
    """The new or changed rows of one micro-batch, with its stream id and batch number."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def is_first(self) -> bool:
        """Whether this batch starts a new stream (no checkpoint) and so overwrites the tables."""
        return self.number == 0

    @property
    def stamp(self) -> dict:
        """The metadata committed to a table in the same write as this batch's rows."""
        return {"stream_id": self.stream_id, "micro_batch": self.number}

    def is_in(self, table: Table) -> bool:
        """Check if ``table`` already has this batch, as Spark replays the last one on restart."""
        return self.stamp.items() <= table.notes.items()


class ChangeLog:
    """A table with the schema of ``template_df`` to which each micro-batch appends its changes.

    For each ``key``, the row with the highest ``micro_batch`` is current, so replaying a
    micro-batch is idempotent.
    """

    def __init__(
        self, template_df: DataFrame, key: Sequence[str], folder: str, name: str
    ):
        self.schema, self.key = template_df.schema, key
        self.table = Table(template_df.sparkSession, folder, name)

    def write(self, batch: MicroBatch, df: DataFrame) -> None:
        write = self.table.replace if batch.is_first else self.table.append
        write(df.withColumn("micro_batch", bigint(batch.number)), **batch.stamp)
        if batch.number % REWRITE_EVERY == 0:
            self.settle()

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by the key columns in ``among``."""
        return self._latest(among).drop("micro_batch")

    def settle(self) -> DataFrame:
        """Compact the table to the latest row per key and return those rows."""
        if len(self.table.folders()) > 1:
            self.table.replace(self._latest(), **self.table.notes)
        return self.current()

    def _latest(self, among: DataFrame | None = None) -> DataFrame:
        df = self.table.read_or_empty(self.schema)
        if among is not None:
            df = lookup_join(df, among, among.columns, "left_semi")
        has_appends = len(self.table.folders()) > 1
        return (
            keep_first_per_key(df, self.key, [F.desc("micro_batch")])
            if has_appends
            else df
        )


def read_stream(spark: SparkSession, source: str, name: str, pace: Pace) -> DataFrame:
    """Read ``<source>/<name>.parquet``, either a directory or a single file, as a stream."""
    path = Location(spark, source) / f"{name}.parquet"
    if not path.exists():
        raise SourceError(f"Source table {name} is missing from {source}")
    if path.is_file():
        # The file source accepts a single file only if its path is a glob pattern.
        path = Location(spark, source) / f"{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(str(path))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, however late duplicates arrive. State holds only the keys.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated first.
    This prevents a repeatedly resent row from overloading the task that handles its key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_stream(
    writer: DataStreamWriter, spark: SparkSession, checkpoint: str, pace: Pace
) -> None:
    """Run a streaming query until it has caught up or, if ``pace.every`` is set, until stopped."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    with _use_rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    pace: Pace,
) -> None:
    """Run a stream in update mode, calling ``write_batch`` on each micro-batch."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            MicroBatch(
                batch_df,
                spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
                batch_id,
            )
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(writer, spark, checkpoint, pace)


def sync_aggregate_to_table(
    aggregate_df: DataFrame, key: Sequence[str], target: str, name: str, pace: Pace
) -> DataFrame:
    """Upsert a streaming aggregate into the table ``target/name`` and return the table's rows."""
    change_log = ChangeLog(aggregate_df, key, target, name)
    checkpoint = checkpoint_path(target, name)
    for_each_batch(
        aggregate_df,
        lambda batch: change_log.write(batch, batch.rows),
        checkpoint,
        pace,
    )
    return change_log.settle()


def checkpoint_path(target: str, name: str) -> str:
    """Return the checkpoint location of the stream ``name``, alongside its output tables."""
    return f"{target}/stream_checkpoints/{name}"


def get_pinned_value(
    spark: SparkSession, checkpoint: str, name: str, value: str
) -> str:
    """Return the value stored as ``name`` in the checkpoint, saving ``value`` on the first run."""
    value_file = Location(spark, checkpoint) / f"{name}.txt"
    if not value_file.exists():
        value_file.create_text(value)
    return value_file.read_text()


def pin_parameters(spark: SparkSession, checkpoint: str, **parameters) -> None:
    """Save ``parameters`` on the first run and raise if the stream resumes with different ones."""
    requested = ", ".join(f"{name}={value}" for name, value in parameters.items())
    if (
        pinned := get_pinned_value(spark, checkpoint, "parameters", requested)
    ) != requested:
        raise ValueError(
            f"The stream at {checkpoint} was started with {pinned}, not {requested}"
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB. Queries copy the config at start, so it is safe to reset."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
