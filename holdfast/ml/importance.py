"""Permutation importance: the drop in AUC when a feature is permuted across customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.ml.features import build_training_frame
from holdfast.ml.metrics import compute_probability_metrics
from holdfast.ml.model import ChurnModel, load_model
from holdfast.ml.training import ensure_evaluated_warehouse, read_holdout_predictions
from holdfast.operators.reshape import explode_literals, union_by_name
from holdfast.operators.sampling import generate_permutations

_BASELINE_MARKER = ""


def permutation_importance(
    model: ChurnModel, examples_df: DataFrame, repeats: int, seed: int
) -> DataFrame:
    """Rank the model's features by the mean AUC drop when each is permuted across ``examples_df``.

    Each repeat pairs every row with one donor row that supplies all its permuted values, and all
    variants are scored in a single pass. Averaging the drops rather than the AUCs prevents rounding
    error from giving an unused feature a nonzero importance.
    """
    feature = F.col("feature")
    auc = F.col("auc")
    base_auc = F.col("base_auc")
    paired_df = generate_permutations(
        examples_df, "customer_id", model.features, repeats, seed
    )
    baseline_df = examples_df.withColumns(
        {"feature": F.lit(_BASELINE_MARKER), "repeat": F.lit(0)}
    )
    variants_df = union_by_name(
        [paired_df.withColumn("feature", explode_literals(model.features)), baseline_df]
    )
    inputs = {
        name: F.when(feature == name, F.col("donor")[name]).otherwise(F.col(name))
        for name in model.features
    }
    metrics_df = compute_probability_metrics(
        model.score(variants_df, inputs=inputs), ["feature", "repeat"]
    )

    base_auc_expr = F.max(F.when(feature == _BASELINE_MARKER, auc)).over(
        Window.partitionBy()
    )
    rank_window = Window.orderBy(F.desc("importance"), feature)
    return (
        metrics_df.withColumn("base_auc", base_auc_expr)
        .where(feature != _BASELINE_MARKER)
        .groupBy(feature, "n_test", base_auc)
        .agg((base_auc - F.avg(base_auc - auc)).alias("shuffled_auc"))
        .withColumn("importance", base_auc - F.col("shuffled_auc"))
        .withColumn("position", F.row_number().over(rank_window))
    )


def feature_importance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Rank the model's features by permutation importance on the holdout set."""
    warehouse = ensure_evaluated_warehouse(spark, source, target)
    model = load_model(spark, warehouse)
    holdout_df = build_training_frame(
        read_holdout_predictions(spark, warehouse), model.features
    )
    return permutation_importance(model, holdout_df, repeats, seed)
