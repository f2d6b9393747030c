"""Feature analysis: churn drivers, pairwise correlations and drift."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.analysis.exploration import analysis_frame, get_numeric_features
from holdfast.functions.dates import month_ends
from holdfast.functions.labels import LABEL, is_labelled
from holdfast.functions.numbers import safe_corr, percent, total
from holdfast.ml.features import MODEL_FEATURES, fill_missing_features, model_frame
from holdfast.operators.ranking import mean_rank, rank_auc, rank_values
from holdfast.operators.reshape import (
    explode_records,
    create_category_df,
    melt,
    create_single_row_df,
    union_by_name,
)
from holdfast.operators.skew import salted_join
from holdfast.plans.snapshots import build_snapshot_view
from holdfast.sources.scratch import materialize

DRIFT_MONTHS = 3

# Additive smoothing applied to each bin count to avoid log(0) for empty bins.
DRIFT_SMOOTHING = 0.5


def churn_drivers(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure how well each numeric feature separates churned from retained customers.

    ``auc`` is exact. Values far from 0.5 in either direction indicate a predictive feature.
    """
    mart_df = materialize(analysis_frame(spark, source, as_of).where(is_labelled()))
    features = get_numeric_features(mart_df)
    melted_df = melt(mart_df, features, [LABEL])
    value = F.col("value")
    churned = F.col(LABEL) == 1
    ranked_df = rank_values(melted_df, ["feature"], churned=churned)
    auc_df = ranked_df.groupBy("feature").agg(rank_auc("churned").alias("auc"))
    stats_df = (
        union_by_name([melted_df, create_category_df(spark, "feature", features)])
        .groupBy("feature")
        .agg(
            F.count(value).alias("n"),
            F.avg(F.when(~churned, value)).alias("mean_retained"),
            F.avg(F.when(churned, value)).alias("mean_churned"),
            safe_corr(value, LABEL).alias("correlation"),
        )
    )
    return stats_df.join(F.broadcast(auc_df), "feature", "left")


def compute_correlations(
    df: DataFrame, features: Sequence[str], id_col: str
) -> DataFrame:
    """Compute pairwise Pearson and exact Spearman correlations. ``features`` must have no nulls."""
    melted_df = melt(df, features, [id_col])
    ranks_df = rank_values(melted_df, ["feature"]).select(
        "feature", "value", mean_rank().alias("rank")
    )

    def pivot_to_array(column: str) -> Column:
        aggs = (
            F.max(F.when(F.col("feature") == name, F.col(column)))
            for name in sorted(features)
        )
        return F.array(*aggs).alias(column)

    vectors_df = (
        salted_join(melted_df, ranks_df, ["feature", "value"], "inner")
        .groupBy(id_col)
        .agg(pivot_to_array("value"), pivot_to_array("rank"))
    )
    # Add a null placeholder row so that every pair appears in the result even for empty input.
    vectors_df = union_by_name([vectors_df, create_single_row_df(df.sparkSession)])
    pairs = explode_records(
        {"a": a, "b": b} for a, b in combinations(range(len(features)), 2)
    )
    a = F.col("a")
    b = F.col("b")
    value = F.col("value")
    rank = F.col("rank")
    feature_names = F.lit(sorted(features))
    return (
        vectors_df.select(value, rank, pairs)
        .groupBy(a, b)
        .agg(
            feature_names[a].alias("feature_a"),
            feature_names[b].alias("feature_b"),
            F.count(value).alias("n"),
            safe_corr(value[a], value[b]).alias("pearson"),
            safe_corr(rank[a], rank[b]).alias("spearman"),
        )
        .drop("a", "b")
    )


def feature_correlations(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute linear and rank correlations between model features to find redundant ones."""
    return compute_correlations(
        materialize(model_frame(spark, source, as_of)), MODEL_FEATURES, "customer_id"
    )


def churn_rate_by_decile(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute churn rate by decile of each model feature. Tied values share a decile."""
    melted_df = melt(model_frame(spark, source, as_of), MODEL_FEATURES, [LABEL])
    return (
        rank_values(melted_df, ["feature"], churned=F.col(LABEL) == 1)
        .groupBy(
            "feature", F.expr("int(1 + 10 * n_before div n_total)").alias("decile")
        )
        .agg(
            F.sum("n").alias("n_customers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("churned").alias("n_churned"),
        )
        .withColumn("churn_rate_pct", percent("n_churned", "n_customers"))
    )


def population_stability_index(
    snapshots_df: DataFrame, features: Sequence[str], base: date
) -> DataFrame:
    """Compute each feature's population stability index between ``base`` and the other snapshot.

    Bin edges are the baseline deciles. A value's bin is derived from the number of baseline rows
    below it, so ranking both snapshots together assigns bins without a join.
    """
    melted_df = melt(snapshots_df, features, ["as_of"])
    ranked_df = rank_values(melted_df, ["feature"], base=F.col("as_of") == base)
    bin_index = F.expr("least(9, 10 * base_before div nullif(base_total, 0))")
    last_bins_df = create_category_df(
        snapshots_df.sparkSession, "feature", features
    ).withColumn("bin", F.lit(9))
    bin_counts_df = (
        union_by_name([ranked_df.withColumn("bin", bin_index), last_bins_df])
        .groupBy("feature", "bin")
        .agg(
            total("base").alias("base"),
            total(F.col("n") - F.col("base")).alias("current"),
        )
    )

    def get_share(count_col: str) -> Column:
        smoothed = F.col(count_col) + DRIFT_SMOOTHING
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    psi_term = (get_share("current") - get_share("base")) * F.ln(
        get_share("current") / get_share("base")
    )
    has_both_snapshots = (F.sum("base") > 0) & (F.sum("current") > 0)
    return (
        bin_counts_df.withColumn("shift", psi_term)
        .groupBy("feature")
        .agg(
            F.sum("base").alias("n_base"),
            F.sum("current").alias("n_current"),
            F.when(has_both_snapshots, F.count("*").cast("int")).alias("n_bins"),
            F.when(has_both_snapshots, F.sum("shift")).alias("psi"),
        )
    )


def feature_drift(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    base: date | None = None,
) -> DataFrame:
    """Measure each model feature's drift since ``base``, by default three month ends earlier.

    A ``psi`` above about 0.25 is a common threshold for retraining.
    """
    base = base or month_ends(as_of, DRIFT_MONTHS + 1)[0]
    snapshots_df = fill_missing_features(
        build_snapshot_view(spark, source, [base, as_of])
    )
    return population_stability_index(snapshots_df, MODEL_FEATURES, base)
