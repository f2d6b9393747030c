"""Exact ranks, quantiles and AUC over groups too large for one task.

A window over a whole feature or class would sort it in a single task, and Spark's exact
``percentile`` keeps a group's values in memory. These operators instead count each distinct value,
range-partition the counts, and offset each range by the totals of the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.numbers import safe_divide
from holdfast.sources.scratch import materialize


def assign_ranges(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition ``df`` by ``order`` and add the partition id as ``_range``."""
    # Range bounds are resampled on every execution, so materialize to keep them stable.
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<count>_before`` and ``<count>_total`` for each column in ``count_cols``.

    ``_before`` sums the group's preceding rows by ``order``, and ``_total`` sums the whole group.
    ``order`` must be unique within a group, and ``group_cols`` must be non-null.
    """
    return add_running_totals_by_range(
        assign_ranges(df, *group_cols, *order), group_cols, order, count_cols
    )


def add_running_totals_by_range(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`add_running_totals`, for rows already partitioned by :func:`assign_ranges`.

    The ranges can be reused for any grouping, provided they follow ``order`` within each group.
    """
    range_key = [*group_cols, "_range"]

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    group_window = Window.partitionBy(*group_cols)
    range_window = Window.partitionBy(*range_key).orderBy(*order)
    offsets_df = (
        ranged_df.groupBy(range_key)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *range_key,
            *(
                sum_preceding(name, group_window.orderBy("_range")).alias(
                    f"{name}_offset"
                )
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ),
        )
    )
    local_sums_df = ranged_df.withColumns(
        {f"{name}_local": sum_preceding(name, range_window) for name in count_cols}
    )
    return local_sums_df.join(offsets_df, range_key).select(
        *ranged_df.drop("_range").columns,
        *(
            (F.col(f"{name}_offset") + F.col(f"{name}_local")).alias(f"{name}_before")
            for name in count_cols
        ),
        *(f"{name}_total" for name in count_cols),
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by a unique ``order``, with a 1-based ``position``.

    Up to the window group limit threshold, Spark keeps only ``n`` rows per group in each input
    partition before the shuffle. Above it, Spark would sort a whole group in one task, so the rows
    are numbered using range partitions instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return df.withColumn("position", position).where(F.col("position") <= n)
    numbered_df = add_running_totals(
        df.withColumn("rows", F.lit(1)), group_cols, order, ["rows"]
    )
    position = (F.col("rows_before") + 1).cast("int").alias("position")
    return numbered_df.where(F.col("rows_before") < n).select(*df.columns, position)


def rank_values(
    df: DataFrame, group_cols: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return the counts ``n``, ``n_before`` and ``n_total`` per group and distinct ``value``.

    Each named predicate in ``conditions`` is counted and accumulated in the same way.
    """
    counts_df = df.groupBy(*group_cols, "value").agg(
        F.count("*").alias("n"),
        *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
    )
    return add_running_totals(counts_df, group_cols, ["value"], ["n", *conditions])


def _value_at(index: Column) -> Column:
    return F.max(F.when(F.col("n_before") <= index, F.col("value")))


def interpolated_quantile(p: float) -> Column:
    """Aggregate :func:`rank_values` output to the value interpolated at index ``p * (n - 1)``."""
    position = p * (F.col("n_total") - 1)
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def discrete_quantile(numerator: int, denominator: int) -> Column:
    """Aggregate :func:`rank_values` output to a discrete quantile.

    This is the smallest value whose cumulative row fraction is at least ``numerator/denominator``.
    """
    return F.max(
        F.when(
            F.col("n_before") * denominator < F.col("n_total") * numerator,
            F.col("value"),
        )
    )


def mean_rank() -> Column:
    """Return the 1-based rank of a :func:`rank_values` row, averaged over ties."""
    return F.col("n_before") + (F.col("n") + 1) / 2


def rank_auc(positive_col: str) -> Column:
    """Aggregate :func:`rank_values` output to the AUC, with positives counted in ``positive_col``.

    Ties count as half, and the result is null unless both classes are present. Pairs are counted
    as decimals to avoid overflow and keep the result independent of summation order.
    """
    positives = F.col(positive_col).cast("decimal(18,0)")
    negatives = F.col("n") - F.col(positive_col)
    negatives_before = F.col("n_before") - F.col(f"{positive_col}_before")
    twice_u_statistic = F.sum(
        positives * (2 * negatives_before + negatives).cast("decimal(18,0)")
    )
    return safe_divide(
        twice_u_statistic.cast("double"), 2.0 * F.sum(positive_col) * F.sum(negatives)
    )
