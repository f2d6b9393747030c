"""Unions, unpivoting and conditional updates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric ``features`` as doubles into ``(feature, value)`` rows, dropping nulls."""
    value_cols = [F.col(name).cast("double").alias(name) for name in features]
    return df.unpivot([*keep], value_cols, "feature", "value").where(
        F.col("value").isNotNull()
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record of columns or literals."""
    structs = (
        F.struct(*(F.lit(v).alias(k) for k, v in record.items())) for record in records
    )
    return F.inline(F.array(*structs))


def explode_literals(values: Iterable) -> Column:
    """Explode each input row into one row per literal in ``values``."""
    return F.explode(F.array(*map(F.lit, values)))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).select()


def create_category_df(spark: SparkSession, name: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame of the categories a report must list even when empty."""
    return create_single_row_df(spark).select(explode_literals(values).alias(name))


def update_where(
    df: DataFrame, condition: Column, column: str, value: Column
) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` is true, leaving other rows unchanged."""
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def update_from(
    df: DataFrame, updates_df: DataFrame, key: str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows that match on ``key`` with ``assignments`` evaluated against ``updates_df``."""
    new_values = F.struct(
        *(value.alias(name) for name, value in assignments.items())
    ).alias("_new")
    joined_df = df.join(updates_df.select(key, new_values), key, "left")
    matched = F.col("_new")
    updated_cols = {
        name: F.when(matched.isNull(), F.col(name)).otherwise(matched[name])
        for name in assignments
    }
    return joined_df.withColumns(updated_cols).select(df.columns)


def add_change_type(after_df: DataFrame, before_df: DataFrame, key: str) -> DataFrame:
    """Compare ``after_df`` with ``before_df`` and add a ``change`` column to it.

    The value is ``inserted``, ``updated`` or ``unchanged``. Both inputs must have one row per
    ``key``. The comparison is null-safe.
    """
    payload = F.struct(*(name for name in after_df.columns if name != key))
    change_type = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before").eqNullSafe(payload), "unchanged")
        .otherwise("updated")
    )
    joined_df = after_df.join(
        before_df.select(key, payload.alias("_before")), key, "left"
    )
    return joined_df.select(*after_df.columns, change_type.alias("change"))
