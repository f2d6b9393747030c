"""Unsupervised customer segmentation using k-means on usage, support load and recency."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.ml.model import repartition_for_training
from holdfast.ml.scaling import compute_scaling_stats, standardise_features
from holdfast.operators.concurrency import run_concurrently
from holdfast.plans.mart import open_mart
from holdfast.sources.scratch import materialize

BEHAVIOUR_FEATURES = (
    "total_logins",
    "avg_session_minutes",
    "distinct_features_used",
    "total_tickets",
    "days_since_last_login",
)

_MAX_ITERATIONS = 100

# K-means converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.002


def segment(
    df: DataFrame, features: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Return each customer's ``segment`` (1 is the largest) and ``distance`` to its centroid.

    Features are log-transformed so that a few very large accounts do not form their own clusters,
    then standardised so that each has equal weight.
    """
    log_cols = (F.log1p(F.greatest(name, F.lit(0))).alias(name) for name in features)
    log_scaled_df = materialize(df.select("customer_id", *log_cols))
    n_rows, scaling_stats = run_concurrently(
        df.sparkSession,
        log_scaled_df.count,
        lambda: compute_scaling_stats(log_scaled_df, features),
    )
    point = F.col("point")
    points_df = log_scaled_df.select(
        "customer_id", standardise_features(scaling_stats).alias("point")
    )
    points_df = points_df.withColumn("features", array_to_vector(point))
    if n_rows:
        kmeans = KMeans(k=segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE)
        clustered_df = kmeans.fit(
            repartition_for_training(points_df, n_rows)
        ).transform(points_df)
    else:
        clustered_df = points_df.withColumn("prediction", F.lit(0))

    dims = range(len(features))
    centroids_df = (
        clustered_df.groupBy("prediction")
        .agg(
            F.count("*").alias("size"),
            F.array(*(F.avg(point[i]) for i in dims)).alias("centre"),
        )
        .withColumn(
            "segment", F.row_number().over(Window.orderBy(F.desc("size"), "centre"))
        )
    )
    distance = F.sqrt(sum((point[i] - F.col("centre")[i]) ** 2 for i in dims))
    segmented_df = clustered_df.join(F.broadcast(centroids_df), "prediction")
    return segmented_df.select("customer_id", "segment", distance.alias("distance"))


def customer_segments(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    segments: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers by behaviour so that each segment can get a targeted programme."""
    return segment(open_mart(spark, source, as_of), BEHAVIOUR_FEATURES, segments, seed)
