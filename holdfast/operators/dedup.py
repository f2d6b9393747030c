"""Helpers for deduplicating by key and finding the dropped duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.skew import lookup_join, get_shuffle_partitions
from holdfast.sources.scratch import materialize

COPIES_PER_CHUNK = 100_000


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order``.

    Spark plans the row number filter as a window group limit before and after the shuffle, so even
    a heavily duplicated key shuffles at most one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .drop("_position")
    )


def find_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Detecting those keys shuffles only the key columns."""
    duplicate_keys_df = df.groupBy(*key).count().where("count > 1").drop("count")
    return lookup_join(df, materialize(duplicate_keys_df), key, "left_semi")


def subtract_rows(df: DataFrame, taken: DataFrame) -> DataFrame:
    """Remove one matching row from ``df`` for each row in ``taken``.

    Equivalent to ``exceptAll``, but heavily duplicated rows are rebuilt in chunks across many
    tasks, whereas ``exceptAll`` would hold all the copies in a single task's memory.
    """
    signed_df = df.withColumn("_n", F.lit(1)).unionByName(
        taken.withColumn("_n", F.lit(-1))
    )
    n_copies = F.col("_n")
    chunk_start = F.col("_start")
    chunks_df = (
        signed_df.groupBy(df.columns)
        .agg(F.sum(n_copies).alias("_n"))
        .where(n_copies > 0)
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(1), n_copies, F.lit(COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(df), *df.columns, chunk_start)
    )
    copy_indices = F.sequence(
        chunk_start, F.least(n_copies, chunk_start + COPIES_PER_CHUNK - 1)
    )
    return chunks_df.withColumn("_copy", F.explode(copy_indices)).select(df.columns)
