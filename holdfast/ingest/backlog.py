"""Incremental, exactly-once ingestion into each table, regardless of record arrival order.

Each run writes a manifest of the record IDs it read. A table commits its ingest state in the same
write as its rows: for each batch, the manifests it has processed and the batch digest at that time.
When a batch's digest changes, the records missing from those manifests form the table's backlog.
"""

import uuid
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ingest.records import validate_and_deduplicate
from holdfast.operators.concurrency import map_concurrently
from holdfast.sources.scratch import scratch_copy

INGESTED_RECORDS = "taken_records"

# Maps batch number (a string, for JSON) to its "digest" and processed "id_lists"; one entry a night.
IngestState = dict[str, dict]


class Sink(NamedTuple):
    """A table's ingest state and a callback that writes validated records with the new state."""

    taken: IngestState
    write: Callable[[DataFrame, IngestState], object]


def batch_digests(landing_df: DataFrame) -> dict[str, str]:
    """Return a checksum of each batch's record IDs, used to detect changed batches."""
    digest = F.sum(F.xxhash64("record_id").cast("decimal(38,0)")).cast("string")
    return {
        str(batch): value
        for batch, value in landing_df.groupBy("batch_no").agg(digest).collect()
    }


def take_in(landing_df: DataFrame, sinks: Iterable[Sink], state_dir: str) -> None:
    """Write unprocessed records to each sink, storing record ID manifests under ``state_dir``.

    Only new and changed batches are parsed. Ingested records can be archived at any time.
    """
    spark = landing_df.sparkSession
    digests = batch_digests(landing_df)

    def get_changed_batches(state: IngestState) -> list[str]:
        return [
            b
            for b, digest in digests.items()
            if state.get(b, {}).get("digest") != digest
        ]

    stale_sinks = [sink for sink in sinks if get_changed_batches(sink.taken)]
    if not stale_sinks:
        return
    batches = {
        batch for sink in stale_sinks for batch in get_changed_batches(sink.taken)
    }
    batch_filter = F.col("batch_no").isin(sorted(map(int, batches)))
    manifest_dir = f"{state_dir}/{INGESTED_RECORDS}"
    manifest_id = uuid.uuid4().hex

    def write_backlog(validated_df: DataFrame, sink: Sink) -> None:
        manifests = {
            batch: sink.taken.get(batch, {}).get("id_lists", []) for batch in batches
        }
        if paths := {
            f"{manifest_dir}/{name}" for names in manifests.values() for name in names
        }:
            ingested_df = spark.read.parquet(*paths).where(batch_filter)
            validated_df = validated_df.join(ingested_df, "record_id", "left_anti")
        updates = {
            b: {"digest": digests[b], "id_lists": [*manifests[b], manifest_id]}
            for b in batches
        }
        sink.write(validated_df, sink.taken | updates)

    with scratch_copy(
        validate_and_deduplicate(landing_df.where(batch_filter))
    ) as validated_df:
        validated_df.select("batch_no", "record_id").write.parquet(
            f"{manifest_dir}/{manifest_id}"
        )
        map_concurrently(spark, partial(write_backlog, validated_df), stale_sinks)
