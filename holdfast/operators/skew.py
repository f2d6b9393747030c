"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import total

# Keys with more than HOT_KEY_SHARE of the rows are salted across up to MAX_SALTS tasks.
HOT_KEY_SHARE = 0.002
MAX_SALTS = 1024

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def frequent_keys(df: DataFrame, key: Sequence[str], share: float) -> Column:
    """Return a predicate that matches every key with more than ``share`` of the rows.

    Uses a single ``freqItems`` pass over a hash of the key. At most ``1 / share`` hashes are kept,
    and they may include false positives.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    (hashes,) = (
        df.selectExpr(f"{hash_expr} AS digest").freqItems(["digest"], share).first()
    )
    return (
        F.expr(f"{hash_expr} IN ({', '.join(map(str, hashes))})")
        if hashes
        else F.lit(False)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` of any size, salting hot keys to spread them across tasks.

    Rows with a hot key (null included) are salted by input partition id, which also spreads exact
    duplicates and keeps salts stable on task retries. Only lookup rows with hot keys are
    replicated. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated lookup rows")
    n_salts = min(MAX_SALTS, get_shuffle_partitions(df))
    is_hot_key = frequent_keys(df, on, HOT_KEY_SHARE)
    salted_df = df.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % n_salts).otherwise(0)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", F.explode(salt_values))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` that is usually small.

    The lookup's size is measured first. If it is within the limits, it is broadcast to avoid
    shuffling ``df``; otherwise this falls back to a salted join.
    """
    row_bytes = F.octet_length(F.struct(*lookup_df.columns).cast("string"))
    n_rows, n_bytes = lookup_df.agg(F.count("*"), total(row_bytes)).first()
    if n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), [*on], how)
    return salted_join(df, lookup_df, on, how)
