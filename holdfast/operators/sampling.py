"""Random samples and splits of exact size that do not depend on row order or file layout.

A seeded hash of each row's key puts the rows of a stratum in random order. Because the hash is
uniform, its leading bits partition that order into evenly sized buckets, so row positions can be
computed without sorting a stratum in one task.
"""

from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.reshape import explode_records, explode_literals
from holdfast.sources.scratch import materialize

BUCKET_BITS = 14


def _draw(seed: int, *key: str) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), *key)


def _assign_buckets(df: DataFrame, key_hash: Column) -> DataFrame:
    return df.withColumns(
        {"_draw": key_hash, "_bucket": F.shiftright(key_hash, 64 - BUCKET_BITS)}
    )


def _compute_bucket_offsets(
    bucketed_df: DataFrame, strata_cols: Sequence[str]
) -> DataFrame:
    """Return ``[_start, _end)`` bucket offsets, at most ``2 ** BUCKET_BITS`` rows per stratum."""
    end = F.sum("count").over(Window.partitionBy(*strata_cols).orderBy("_bucket"))
    counts_df = bucketed_df.groupBy(*strata_cols, "_bucket").count()
    return counts_df.withColumns({"_start": end - F.col("count"), "_end": end}).drop(
        "count"
    )


def _position(key: str, bucket_cols: Sequence[str]) -> Column:
    bucket_window = Window.partitionBy(*bucket_cols).orderBy("_draw", key)
    return F.col("_start") + F.row_number().over(bucket_window) - 1


def generate_permutations(
    df: DataFrame, key: str, columns: Sequence[str], repeats: int, seed: int
) -> DataFrame:
    """Return each row once per 1-based ``repeat``, with a random row's ``columns`` as ``donor``.

    Within a repeat each row is a donor exactly once: the rows are numbered in one random order,
    then joined by position to another random order for each repeat. ``key`` must be unique.
    """
    repeat = F.col("repeat")
    bucket_cols = ["repeat", "_bucket"]
    replicated_df = df.withColumn("repeat", explode_literals(range(repeats + 1)))
    bucketed_df = _assign_buckets(replicated_df, _draw(seed, "repeat", key))
    offsets_df = F.broadcast(_compute_bucket_offsets(bucketed_df, ["repeat"]))
    indexed_df = materialize(
        bucketed_df.join(offsets_df, bucket_cols).withColumn(
            "_at", _position(key, bucket_cols)
        )
    )
    donors_df = indexed_df.where(repeat > 0).select(
        "_at", repeat, F.struct(*columns).alias("donor")
    )
    return (
        indexed_df.where(repeat == 0)
        .select(*df.columns, "_at")
        .join(donors_df, "_at")
        .drop("_at")
    )


def assign_random_groups(
    df: DataFrame,
    key: str,
    stratum: Column,
    sizes: Mapping[Hashable, Sequence[int]],
    seed: int,
) -> Column:
    """Return an expression that randomly assigns the rows of ``df`` to groups of exact sizes.

    In stratum ``s``, ``sizes[s][i]`` rows get group id ``i`` and any remaining rows get the next
    id. Only buckets containing a group boundary are sorted, and only the boundary rows are
    collected. The expression compares against those rows, so applying it needs no shuffle.
    """
    key_hash = _draw(seed, key)
    bucketed_df = _assign_buckets(df.select(key, stratum.alias("_stratum")), key_hash)
    boundaries = [
        {"_of": stratum_value, "_hand": group_id, "_cut": boundary}
        for stratum_value, group_sizes in sizes.items()
        for group_id, boundary in enumerate(accumulate(group_sizes))
    ]
    if not boundaries:
        return F.lit(0)
    boundary_buckets_df = (
        _compute_bucket_offsets(bucketed_df, ["_stratum"])
        .select("*", explode_records(boundaries))
        .where("_stratum = _of AND _start <= _cut AND _cut < _end")
    )
    boundary_rows_df = (
        bucketed_df.join(F.broadcast(boundary_buckets_df), ["_stratum", "_bucket"])
        .withColumn("_position", _position(key, ["_stratum", "_hand"]))
        .where("_position = _cut")
        .select("_stratum", "_draw", key)
    )
    group_id = F.lit(0)
    for stratum_value, boundary_hash, boundary_key in boundary_rows_df.collect():
        at_or_after = (key_hash > boundary_hash) | (
            (key_hash == boundary_hash) & (F.col(key) >= boundary_key)
        )
        group_id += ((stratum == stratum_value) & at_or_after).cast("int")
    return group_id


def in_sample(keys_df: DataFrame, key: str, size: int, seed: int) -> Column:
    """Return a predicate that uniformly samples exactly ``size`` of the distinct keys in ``keys_df``."""
    return assign_random_groups(keys_df, key, F.lit(0), {0: [size]}, seed) == 0


def allocate_proportionally(
    sizes: Mapping[int, int], share: Fraction
) -> dict[int, int]:
    """Allocate ``ceil(share * total rows)`` across strata in proportion to their ``sizes``.

    Uses the largest remainder method, with ties going to the higher stratum.
    """
    n_rows = sum(sizes.values())
    sample_size = ceil(share * n_rows)
    exact_quotas = {
        stratum: Fraction(sample_size * size, n_rows or 1)
        for stratum, size in sizes.items()
    }
    quotas = {stratum: floor(quota) for stratum, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas,
        key=lambda stratum: (exact_quotas[stratum] % 1, stratum),
        reverse=True,
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def even_group_sizes(n_rows: int, n_groups: int) -> list[int]:
    """Return sizes that split ``n_rows`` evenly, spreading the remainder over the first groups."""
    return [
        n_rows // n_groups + (group_id < n_rows % n_groups)
        for group_id in range(n_groups)
    ]
