"""Approximate aggregations with fixed-size sketches, to avoid shuffling every distinct id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import coalesce_zero, safe_divide
from holdfast.operators.reshape import explode_records, union_by_name
from holdfast.operators.skew import frequent_keys
from holdfast.plans.staging import stg_usage
from holdfast.sources.inputs import read_raw, read_source
from holdfast.sources.schemas import USAGE
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import publish

DAILY_SKETCHES = "daily_customer_sketches"

# HyperLogLog sketches have 2 ** 14 registers: 16 KB at most, and a standard error of 0.8%.
SKETCH_BITS = 14


def build_daily_sketches(usage: DataFrame) -> DataFrame:
    """Aggregate staged usage by day into a log count and a HyperLogLog sketch of customer ids."""
    return (
        usage.dropna(subset="log_date")
        .groupBy("log_date")
        .agg(
            F.count("*").alias("n_logs"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )


def merge_daily_sketches(sketches: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Merge daily sketches into a log count and an approximate customer count per group."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("n_logs").alias("n_logs"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"),
    )


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish daily sketches and estimate daily, weekly and monthly active customers from them."""
    sketches = build_daily_sketches(stg_usage(spark, source))
    published = publish(sketches, job_folder(spark, target), DAILY_SKETCHES)
    day = F.col("log_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    periods = explode_records(
        {"grain": grain, "period_start": start}
        for grain, start in period_starts.items()
    )
    return merge_daily_sketches(published.select("*", periods), "grain", "period_start")


def approx_heavy_customers(
    spark: SparkSession, source: str, min_share: float = 0.0025
) -> DataFrame:
    """Find heavy hitters in the usage log, such as very large accounts and placeholder ids.

    A frequent-items pass finds at most ``1 / min_share`` candidates. A second pass counts rows per
    candidate, with all other ids in a single group.
    """
    ids = read_source(spark, source, USAGE).select("id_cliente").dropna()
    candidate_id = F.when(
        frequent_keys(ids, ["id_cliente"], min_share), F.col("id_cliente")
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy())
    return (
        ids.groupBy(candidate_id.alias("customer_id"))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumns(
            {
                "share": safe_divide("estimated_rows", total_rows),
                "total_rows": total_rows,
            }
        )
        .where(F.col("customer_id").isNotNull() & (F.col("share") >= min_share))
    )


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, max length and approximate distinct count in one pass."""

    def profile_column(name: str, data_type: str) -> Column:
        # Hash first to support dates, and empty strings, which the sketch would otherwise skip.
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        max_length = (
            F.max(F.length(name)) if data_type == "string" else F.lit(None).cast("int")
        )
        approx_distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg(value_hash, SKETCH_BITS)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
            max_length.alias("max_length"),
            F.least(coalesce_zero(approx_distinct), F.count(name)).alias("n_distinct"),
        )

    profiles = df.agg(
        F.array(*(profile_column(*column) for column in df.dtypes)).alias("columns")
    )
    return profiles.select(F.inline("columns"))


def approx_raw_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute an approximate profile of every column in the four raw tables."""
    return union_by_name(
        approx_profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_raw(spark, source).by_name().items()
    )
