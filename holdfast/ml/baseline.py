"""An interpretable logistic regression baseline for the gradient-boosted churn model."""

from datetime import date
from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from holdfast import DEFAULT_AS_OF
from holdfast.functions.labels import LABEL
from holdfast.ml.features import (
    MODEL_FEATURES,
    balanced_class_weight,
    get_class_sizes,
    model_frame,
    require_both_classes,
)
from holdfast.ml.model import repartition_for_training
from holdfast.ml.scaling import compute_scaling_stats, standardise_features
from holdfast.operators.concurrency import run_concurrently
from holdfast.operators.reshape import explode_records, create_single_row_df
from holdfast.sources.scratch import materialize

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def logistic_baseline(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression and return each feature's churn odds ratio per standard deviation.

    The fit minimises the class-balanced mean log loss plus ``penalty`` times the sum of the
    squared coefficients (L2 regularisation).
    """
    training_df = materialize(model_frame(spark, source, as_of))
    class_sizes, scaling_stats = run_concurrently(
        spark,
        lambda: get_class_sizes(training_df),
        lambda: compute_scaling_stats(training_df, MODEL_FEATURES),
    )
    require_both_classes(class_sizes, "The logistic baseline")
    features_df = repartition_for_training(
        training_df, sum(class_sizes.values())
    ).select(
        LABEL,
        array_to_vector(standardise_features(scaling_stats)).alias("features"),
        balanced_class_weight(class_sizes).alias("weight"),
    )
    model = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=2 * penalty,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(features_df)

    terms = [
        {"term": name, "odds_ratio": exp(coefficient), **stats._asdict()}
        for (name, stats), coefficient in zip(
            scaling_stats.items(), model.coefficients, strict=True
        )
    ]
    intercept = {"term": "intercept", "odds_ratio": exp(model.intercept)}
    return create_single_row_df(spark).select(
        explode_records([*terms, intercept | {"mean": None, "stddev": None}])
    )
