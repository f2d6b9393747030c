"""The model training job and the reports built from its predictions."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.labels import CHURNED, LABEL, RETAINED, is_churned
from holdfast.functions.numbers import bigint, safe_divide
from holdfast.ml.features import MODEL_FEATURES, build_training_frame
from holdfast.ml.metrics import compute_class_metrics, compute_probability_metrics
from holdfast.ml.model import (
    DEFAULT_BOOSTING,
    MODEL,
    PROBABILITY,
    Boosting,
    ChurnModel,
    fit_model,
    has_model,
    load_model,
    predicted,
    write_model,
)
from holdfast.ml.splits import TEST, Examples, TrainTestSplit, hold_out
from holdfast.operators.concurrency import run_concurrently
from holdfast.operators.reshape import create_category_df, union_by_name
from holdfast.plans.mart import (
    DatedMart,
    fct_customer_kpis,
    get_mart_as_of,
    read_published_mart,
    require_matching_source,
)
from holdfast.sources.scratch import job_folder, scratch_folder
from holdfast.sources.tables import Table, publish
from holdfast.sources.versions import Versions

PREDICTIONS = "model_predictions"
EVALUATION = "model_evaluation"

CALIBRATION_BINS = 10


def train_model(
    mart_df: DataFrame,
    warehouse: str,
    settings: Boosting = DEFAULT_BOOSTING,
    features: Sequence[str] = MODEL_FEATURES,
    vintage: tuple = (),
) -> DataFrame:
    """Fit the model on 80% of the labelled customers and return its evaluation on the rest.

    Replaces the model, the predictions for all labelled customers and the evaluation under
    ``warehouse``. The model is activated last, so an unevaluated model is never used.
    """
    labelled_df = select_labelled_customers(mart_df, features)
    split = hold_out(Examples.of(labelled_df))
    model = replace(fit_model(split.train, settings, features), vintage=vintage)
    evaluation_df, activate_model = stage_model(model, labelled_df, split, warehouse)
    activate_model()
    return evaluation_df


def select_labelled_customers(mart_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select labelled customers with their plan and ``features``, which cannot be ids or labels."""
    allowed = {
        name for name, dtype in mart_df.dtypes if dtype in ("bigint", "double")
    } | {"plan"}
    if invalid := [name for name in features if name not in allowed]:
        raise ValueError(
            f"Neither the plan nor a measure of the mart: {', '.join(invalid)}"
        )
    return build_training_frame(mart_df, [*dict.fromkeys(["plan", *features])])


def stage_model(
    model: ChurnModel, labelled_df: DataFrame, split: TrainTestSplit, warehouse: str
) -> tuple[DataFrame, Callable[[], None]]:
    """Write the model and its evaluation; return the evaluation and a model activation callback."""
    spark = labelled_df.sparkSession
    evaluation_df, activate_model = run_concurrently(
        spark,
        lambda: _publish_evaluation(model, labelled_df, split, warehouse),
        lambda: write_model(spark, model, warehouse),
    )
    predictions_version = Table(spark, warehouse, PREDICTIONS).current()["number"]
    return evaluation_df, partial(activate_model, predictions=predictions_version)


def _publish_evaluation(
    model: ChurnModel, labelled_df: DataFrame, split: TrainTestSplit, warehouse: str
) -> DataFrame:
    scored_df = model.score(labelled_df.withColumn("split", split.part))
    scored_df = scored_df.withColumn("predicted", predicted(F.col(PROBABILITY)))
    predictions_df = publish(
        scored_df,
        warehouse,
        PREDICTIONS,
        train_churned=split.train.sizes[CHURNED],
        train_retained=split.train.sizes[RETAINED],
        test_churned=split.test.sizes[CHURNED],
        test_retained=split.test.sizes[RETAINED],
    )
    report_df = compute_class_metrics(
        predictions_df.where(F.col("split") == TEST), F.col("predicted")
    )
    report_df = report_df.withColumn("train_rows", bigint(split.train.n_rows))
    return publish(report_df, warehouse, EVALUATION)


def train_on_published_mart(
    spark: SparkSession,
    warehouse: str,
    settings: Boosting = DEFAULT_BOOSTING,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Train, evaluate and save the churn model from the mart that is already published."""
    mart = read_published_mart(spark, job_folder(spark, warehouse))
    return train_model(mart.rows, warehouse, settings, features, mart.vintage)


def ensure_trained_warehouse(
    spark: SparkSession, source: str, target: str | None, as_of: date = DEFAULT_AS_OF
) -> str:
    """Ensure the warehouse contains a trained model and return the warehouse path.

    Reuses the active model under ``target``, or trains one on the mart of ``source`` if missing.
    """
    warehouse = job_folder(spark, target)
    if not has_model(spark, warehouse):
        mart = get_mart_as_of(spark, source, warehouse, as_of)
        train_model(mart.rows, warehouse, vintage=mart.vintage)
    return warehouse


def ensure_evaluated_warehouse(
    spark: SparkSession, source: str, target: str | None
) -> str:
    """Call :func:`ensure_trained_warehouse` and check that the warehouse matches ``source``.

    Used by reports on the model's customers, which must come from ``source``.
    """
    warehouse = ensure_trained_warehouse(spark, source, target)
    require_matching_source(spark, source, warehouse)
    return warehouse


def get_point_in_time_model(
    spark: SparkSession, warehouse: str, mart: DatedMart
) -> ChurnModel:
    """Return the latest saved model whose training data is no newer than ``mart``.

    If there is none, train one on ``mart`` and activate it only if no other model is active.
    """
    for version in Versions(spark, warehouse, MODEL).history():
        if tuple(version["notes"].get("vintage", ())) <= mart.vintage:
            return load_model(spark, warehouse, version=version["number"])
    output_dir = scratch_folder(spark) if has_model(spark, warehouse) else warehouse
    train_model(mart.rows, output_dir, vintage=mart.vintage)
    return load_model(spark, output_dir)


def read_active_predictions(
    spark: SparkSession, warehouse: str
) -> tuple[DataFrame, dict]:
    """Return the active model's predictions and their class sizes.

    These may not be the latest predictions: a run can fail between evaluation and activation.
    """
    table = Table(spark, warehouse, PREDICTIONS)
    version_number = Versions(spark, warehouse, MODEL).notes.get("predictions")
    version = table.version(version_number) if version_number else table.current()
    return table.read(version), version["notes"]


def read_holdout_predictions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the active model's test set predictions, with feature values as of training time."""
    predictions_df, _ = read_active_predictions(spark, warehouse)
    return predictions_df.where(F.col("split") == TEST)


def undo_class_weighting(
    probability: Column, n_churned: int, n_retained: int
) -> Column:
    """Rescale a class-weighted probability from a 50/50 prior to the true churn rate."""
    churn_weight = probability * n_churned
    return safe_divide(churn_weight, churn_weight + (1 - probability) * n_retained)


def churn_model_train(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    settings: Boosting = DEFAULT_BOOSTING,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Publish the mart, train and save the churn model, and return its holdout metrics."""
    warehouse = job_folder(spark, target)
    fct_customer_kpis(spark, source, warehouse, as_of)
    return train_on_published_mart(spark, warehouse, settings, features)


def holdout_predictions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the probability and prediction for every labelled customer, for error analysis."""
    predictions_df, _ = read_active_predictions(
        spark, ensure_evaluated_warehouse(spark, source, target)
    )
    return predictions_df.select(
        "customer_id", LABEL, "split", PROBABILITY, "predicted"
    )


def model_quality_by_plan(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute holdout accuracy, F1 and AUC within each plan, where revenue is a weak predictor."""
    warehouse = ensure_evaluated_warehouse(spark, source, target)
    return compute_probability_metrics(
        read_holdout_predictions(spark, warehouse), ["plan"]
    )


def score_calibration(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare predicted and observed holdout churn, before and after class weight correction."""
    warehouse = ensure_evaluated_warehouse(spark, source, target)
    _, sizes = read_active_predictions(spark, warehouse)
    probability = F.col(PROBABILITY)
    corrected = undo_class_weighting(
        probability, sizes["train_churned"], sizes["train_retained"]
    )
    bin_number = F.least(
        F.floor(CALIBRATION_BINS * probability) + 1, F.lit(CALIBRATION_BINS)
    )
    binned_df = read_holdout_predictions(spark, warehouse).withColumn(
        "bin", bin_number.cast("int")
    )
    return (
        union_by_name(
            [
                binned_df,
                create_category_df(spark, "bin", range(1, CALIBRATION_BINS + 1)),
            ]
        )
        .groupBy("bin")
        .agg(
            F.count(probability).alias("n_customers"),
            F.count_if(is_churned()).alias("n_churned"),
            F.avg(LABEL).alias("observed_rate"),
            F.avg(probability).alias("mean_probability"),
            F.avg(corrected).alias("mean_corrected"),
            bigint(sizes["test_churned"] + sizes["test_retained"]).alias("n_test"),
            bigint(sizes["test_churned"]).alias("test_churned"),
        )
    )
