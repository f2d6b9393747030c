"""Data profiling for any DataFrame: value distributions, histograms and box plot statistics.

Features are unpivoted so that they share each shuffle. Quantiles are exact unless noted otherwise.
DataFrames broadcast without a size check have one row per feature, or per feature and bin.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdfast.functions.numbers import (
    coalesce_zero,
    percent,
    safe_divide,
    is_non_constant,
)
from holdfast.operators.ranking import (
    assign_ranges,
    interpolated_quantile,
    add_running_totals_by_range,
)
from holdfast.operators.reshape import (
    explode_records,
    create_category_df,
    explode_literals,
    melt,
    union_by_name,
)
from holdfast.operators.skew import lookup_join
from holdfast.sources.scratch import materialize

HISTOGRAM_BINS = 30

# A box plot's whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def numeric_columns(rows: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    numeric_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each column's position, data type and null count in a single pass."""
    n_rows = F.col("_n_rows")
    counts_df = rows.agg(
        F.count("*").alias("_n_rows"), *(F.count(c).alias(c) for c in rows.columns)
    )
    records = (
        {
            "column_name": name,
            "position": position,
            "data_type": data_type,
            "n_rows": n_rows,
            "n_null": n_rows - F.col(name),
        }
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    )
    return counts_df.select(explode_records(records)).withColumn(
        "pct_null", percent("n_null", "n_rows")
    )


def sorted_value_counts(
    rows: DataFrame, features: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count rows (``n``) by feature, value and ``group_cols``, and assign them to sorted ranges.

    This single sort supports both per-group and overall quantiles.
    """
    keys = ["feature", "value", *group_cols]
    counts_df = (
        melt(rows, features, keep=group_cols).groupBy(keys).agg(F.count("*").alias("n"))
    )
    return assign_ranges(counts_df, *keys)


def _cumulative_counts(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add running totals to :func:`sorted_value_counts` output per feature and non-null group."""
    other_group_cols = counts_df.drop(
        "feature", "value", "n", "_range", *group_cols
    ).columns
    non_null_df = counts_df.dropna(subset=group_cols) if group_cols else counts_df
    return add_running_totals_by_range(
        non_null_df, ["feature", *group_cols], ["value", *other_group_cols], ["n"]
    )


def profile_numeric_columns(
    rows: DataFrame, features: Sequence[str], counts_df: DataFrame | None = None
) -> DataFrame:
    """Compute summary statistics and the share of zeros for each feature, ignoring nulls.

    Pass ``counts_df`` to reuse the :func:`sorted_value_counts` of ``rows``, with any grouping.
    """
    counts_df = sorted_value_counts(rows, features) if counts_df is None else counts_df
    melted_df = melt(rows, features)
    value = F.col("value")
    medians_df = (
        _cumulative_counts(counts_df)
        .groupBy("feature")
        .agg(interpolated_quantile(0.5).alias("median"))
    )
    stats_df = (
        union_by_name(
            [melted_df, create_category_df(rows.sparkSession, "feature", features)]
        )
        .groupBy("feature")
        .agg(
            F.count(value).alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean"),
            F.when(is_non_constant(value), F.stddev(value))
            .when(F.count(value) > 1, 0.0)
            .alias("stddev"),
            F.when(is_non_constant(value), F.skewness(value)).alias("skewness"),
            safe_divide(F.count_if(value == 0), F.count(value)).alias("zero_share"),
        )
    )
    return stats_df.join(F.broadcast(medians_df), "feature", "left").select(
        "feature",
        "n",
        "min_value",
        "max_value",
        "mean",
        "median",
        *stats_df.columns[-3:],
    )


def value_counts(rows: DataFrame, category: str, count_col: str = "n") -> DataFrame:
    """Return the count, percentage and rank of each non-null value in a low-cardinality column."""
    counts_df = (
        rows.dropna(subset=category)
        .groupBy(category)
        .agg(F.count("*").alias(count_col))
    )
    rank_window = Window.orderBy(F.desc(count_col), category)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pct = percent(count_col, F.sum(count_col).over(total_window))
    return counts_df.withColumns(
        {"pct": pct, "position": F.row_number().over(rank_window)}
    )


def churn_rate_by(rows: DataFrame, category: str) -> DataFrame:
    """Rank the values of a low-cardinality ``category`` by churn rate among labelled customers."""
    rates_df = rows.groupBy(category).agg(
        F.count("churn_status").alias("n_labelled"),
        percent(F.sum("churn_status"), F.count("churn_status")).alias("churn_rate_pct"),
    )
    rank_window = Window.orderBy(F.desc_nulls_last("churn_rate_pct"), category)
    return rates_df.withColumn("position", F.row_number().over(rank_window))


def histograms(
    rows: DataFrame, features: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins from each feature's min to max, including empty bins.

    The last bin includes the maximum. A constant feature gets a range of width 1 around its value.
    """
    melted_df = melt(rows, features)
    value = F.col("value")
    margin = F.when(is_non_constant(value), 0.0).otherwise(0.5)
    ranges_df = melted_df.groupBy("feature").agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    low = F.col("low")
    high = F.col("high")
    bin_number = F.col("bin")
    bin_offset = F.coalesce(
        safe_divide(bins * (value - low), high - low), F.lit(bins / 2)
    )
    counts_df = (
        melted_df.join(F.broadcast(ranges_df), "feature")
        .groupBy(
            "feature",
            (F.least(F.floor(bin_offset), F.lit(bins - 1)) + 1)
            .cast("int")
            .alias("bin"),
        )
        .count()
    )

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + index * (high - low) / bins)

    return (
        ranges_df.withColumn("bin", explode_literals(range(1, bins + 1)))
        .join(F.broadcast(counts_df), ["feature", "bin"], "left")
        .select(
            "feature",
            bin_number,
            get_bin_edge(bin_number - 1).alias("bin_lower"),
            get_bin_edge(bin_number).alias("bin_upper"),
            coalesce_zero("count").alias("n"),
        )
    )


def _melt_by_group(
    rows: DataFrame, features: Sequence[str], group_col: str, *id_cols: str
) -> DataFrame:
    return melt(rows.dropna(subset=group_col), features, keep=[*id_cols, group_col])


def _flag_outliers(
    values_df: DataFrame, ranked_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each value to its group's quartiles from ``ranked_df`` and flag outliers in ``side``."""
    quartile_aggs = (
        interpolated_quantile(p).alias(name) for name, p in QUARTILES.items()
    )
    quartiles_df = materialize(ranked_df.groupBy(*keys).agg(*quartile_aggs))
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    iqr_margin = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    side = F.when(value < q1 - iqr_margin, "low").when(value > q3 + iqr_margin, "high")
    return lookup_join(values_df, quartiles_df, keys, "inner").withColumn("side", side)


def box_stats(
    rows: DataFrame,
    features: Sequence[str],
    group_col: str,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per feature and non-null ``group_col`` value.

    All are derived from the :func:`sorted_value_counts` of ``rows``; pass ``counts_df`` to reuse it.
    """
    keys = ["feature", group_col]
    is_inlier = F.isnull("side")
    ranked_df = _cumulative_counts(
        (
            sorted_value_counts(rows, features, group_col)
            if counts_df is None
            else counts_df
        ),
        group_col,
    )
    inlier_value = F.when(is_inlier, F.col("value"))
    return (
        _flag_outliers(ranked_df, ranked_df, keys)
        .groupBy(keys)
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def find_outliers(
    rows: DataFrame, features: Sequence[str], group_col: str, id_col: str
) -> DataFrame:
    """Return values outside the :func:`box_stats` whiskers, each with its row's ``id_col``."""
    melted_df = _melt_by_group(rows, features, group_col, id_col)
    keys = ["feature", group_col]
    flagged_df = _flag_outliers(
        melted_df,
        _cumulative_counts(sorted_value_counts(rows, features, group_col), group_col),
        keys,
    )
    return flagged_df.dropna(subset="side").select(
        id_col, "feature", group_col, "value", "side"
    )


def sketched_box_stats(
    rows: DataFrame, features: Sequence[str], group_col: str, accuracy: int = 1000
) -> DataFrame:
    """Compute exact min/max and approximate quartiles (rank error ``1 / accuracy``) in one pass."""
    approx_quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        _melt_by_group(rows, features, group_col)
        .groupBy("feature", group_col)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )
