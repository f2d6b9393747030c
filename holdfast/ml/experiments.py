"""Cross-validation, feature set comparison and hyperparameter tuning, with concurrent fits."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.numbers import bigint
from holdfast.functions.text import map_lookup
from holdfast.ml.features import MODEL_FEATURES, build_training_frame
from holdfast.ml.metrics import compute_probability_metrics
from holdfast.ml.model import (
    DEFAULT_BOOSTING,
    Boosting,
    FitFunction,
    fit_model,
    load_model,
    save_model,
)
from holdfast.ml.splits import (
    Examples,
    TrainTestSplit,
    stratified_kfold_splits,
    hold_out,
)
from holdfast.ml.training import train_on_published_mart
from holdfast.operators.concurrency import map_concurrently, run_concurrently
from holdfast.operators.reshape import (
    explode_records,
    create_category_df,
    union_by_name,
)
from holdfast.plans.mart import open_mart
from holdfast.sources.scratch import job_folder, materialize

TUNED_MODEL = "tuned_churn_model"

# Customer features available in the mart that the base model does not use.
UNUSED_FEATURES = (
    "critical_ticket_ratio",
    "used_financial_features_flag",
    "days_since_last_ticket",
    "days_since_last_interaction",
    "tickets_per_login",
    "plan",
)
FEATURE_SETS = {"base": MODEL_FEATURES, "extended": MODEL_FEATURES + UNUSED_FEATURES}

# Default hyperparameter grid.
LEARNING_RATES = (0.04, 0.1)
DEPTHS = (3, 5)


def _load_examples(
    spark: SparkSession,
    source: str,
    as_of: date,
    features: Sequence[str] = MODEL_FEATURES,
) -> Examples:
    return Examples.of(
        materialize(build_training_frame(open_mart(spark, source, as_of), features))
    )


def churn_cross_validation(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    folds: int = 5,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Return per-fold metrics from stratified k-fold cross-validation to assess model stability."""
    examples = _load_examples(spark, source, as_of)
    splits = dict(enumerate(stratified_kfold_splits(examples, folds), start=1))

    def fit_and_score(fold: int) -> DataFrame:
        model = fit_model(splits[fold].train, settings)
        return model.score(splits[fold].test.rows).withColumn("fold", F.lit(fold))

    metrics_df = compute_probability_metrics(
        union_by_name(map_concurrently(spark, fit_and_score, splits)), ["fold"]
    )
    all_folds_df = create_category_df(spark, "fold", splits).join(
        F.broadcast(metrics_df), "fold", "left"
    )
    zero_fill_cols = ["n_test", "n_churned", "accuracy", "f1"]
    n_train = (examples.n_rows - F.col("n_test")).alias("n_train")
    return all_folds_df.fillna(0, subset=zero_fill_cols).select(
        "fold", n_train, *zero_fill_cols, "auc"
    )


def extended_feature_model(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Compare the base and extended feature sets on the same holdout set."""
    split = hold_out(_load_examples(spark, source, as_of, FEATURE_SETS["extended"]))

    def fit_and_score(name: str) -> DataFrame:
        model = fit_model(split.train, settings, FEATURE_SETS[name])
        return model.score(split.test.rows).withColumn("feature_set", F.lit(name))

    scored_df = union_by_name(map_concurrently(spark, fit_and_score, FEATURE_SETS))
    feature_counts = {name: len(features) for name, features in FEATURE_SETS.items()}
    return compute_probability_metrics(scored_df, ["feature_set"]).select(
        "feature_set",
        map_lookup(F.col("feature_set"), feature_counts).alias("n_features"),
        bigint(split.train.n_rows).alias("n_train"),
        "n_test",
        "accuracy",
        "f1",
        "auc",
    )


def evaluate_param_grid(
    split: TrainTestSplit,
    settings: Boosting,
    learning_rates: Sequence[float] = LEARNING_RATES,
    depths: Sequence[int] = DEPTHS,
    features: Sequence[str] = MODEL_FEATURES,
    fit: FitFunction = fit_model,
) -> dict[Boosting, float]:
    """Return the validation loss for each learning rate and depth at its best tree count."""

    def evaluate_candidate(candidate: Boosting) -> tuple[Boosting, float]:
        losses = fit(split.train, candidate, features).loss_by_tree_count(split.test)
        return replace(candidate, trees=losses.index(min(losses)) + 1), min(losses)

    param_grid = [
        replace(settings, learning_rate=float(rate), max_depth=depth)
        for rate, depth in product(learning_rates, depths)
    ]
    return dict(
        map_concurrently(split.train.rows.sparkSession, evaluate_candidate, param_grid)
    )


def select_best_settings(losses: dict[Boosting, float]) -> Boosting:
    """Return the lowest-loss settings, breaking ties by lower depth, then lower learning rate."""
    return min(
        losses,
        key=lambda params: (losses[params], params.max_depth, params.learning_rate),
    )


def churn_model_tuning(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    learning_rates: Sequence[float] = LEARNING_RATES,
    depths: Sequence[int] = DEPTHS,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Tune learning rate, depth and tree count on validation data; test and save the best model.

    One fit per learning rate and depth covers every tree count. The best model is saved alongside
    the active model; call ``use_tuned_model`` to promote it.
    """
    outer_split = hold_out(_load_examples(spark, source, as_of))
    inner_split = hold_out(outer_split.train)
    losses = evaluate_param_grid(inner_split, settings, learning_rates, depths)
    best_params = select_best_settings(losses)
    model = fit_model(outer_split.train, best_params)
    test_metrics_df, _ = run_concurrently(
        spark,
        lambda: compute_probability_metrics(model.score(outer_split.test.rows), []),
        lambda: save_model(spark, model, job_folder(spark, target), TUNED_MODEL),
    )
    records = (
        {
            "learning_rate": params.learning_rate,
            "max_depth": params.max_depth,
            "n_fit": bigint(inner_split.train.n_rows),
            "n_validation": bigint(inner_split.test.n_rows),
            "n_trees": params.trees,
            "validation_loss": loss,
            "chosen": params == best_params,
            "test_auc": F.when(F.lit(params == best_params), F.col("auc")),
        }
        for params, loss in losses.items()
    )
    return test_metrics_df.select(explode_records(records))


def use_tuned_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Promote the tuned model and report its holdout metrics.

    The model is retrained on the published mart so that all model reports stay consistent with it.
    If the mart has not changed since tuning, retraining produces an identical model.
    """
    tuned_model = load_model(spark, warehouse, TUNED_MODEL)
    return train_on_published_mart(
        spark, warehouse, tuned_model.settings, tuned_model.features
    )
