"""Model promotion: activate the best of several candidates, or any previously saved model."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.labels import LABEL, is_labelled
from holdfast.ml.experiments import (
    FEATURE_SETS,
    TUNED_MODEL,
    select_best_settings,
    evaluate_param_grid,
)
from holdfast.ml.features import MODEL_FEATURES, require_both_classes
from holdfast.ml.metrics import compute_probability_metrics
from holdfast.ml.model import (
    DEFAULT_BOOSTING,
    MODEL,
    PROBABILITY,
    Boosting,
    ChurnModel,
    FitFunction,
    MissingModelError,
    load_model,
    save_model,
    format_saved_model_name,
    make_cached_fit,
)
from holdfast.ml.splits import TEST, Examples, TrainTestSplit, hold_out
from holdfast.ml.training import select_labelled_customers, stage_model
from holdfast.operators.concurrency import map_concurrently
from holdfast.operators.reshape import explode_records
from holdfast.plans.mart import DatedMart, get_mart_as_of, read_published_mart
from holdfast.scoring.portfolio import publish_scores
from holdfast.sources.files import Location
from holdfast.sources.scratch import job_folder
from holdfast.sources.versions import Versions

CANDIDATE_PREFIX = "candidate_"

FIT, VALIDATION = "fit", "validation"

_LISTING_SCHEMA = """
    name string, version int, model string, features array<string>, settings string,
    validation_auc double, in_use boolean
"""


@dataclass(frozen=True)
class Candidate:
    """A candidate model config. ``tune`` grid-searches learning rate, depth and tree count."""

    name: str
    features: Sequence[str] = MODEL_FEATURES
    settings: Boosting = DEFAULT_BOOSTING
    tune: bool = False

    @classmethod
    def parse(cls, text: str) -> "Candidate":
        """From JSON such as ``{"name": "lean", "features": ["mrr"], "settings": {"trees": 9}}``."""
        fields = dict(json.loads(text))
        return cls(**fields | {"settings": Boosting(**fields.get("settings", {}))})


DEFAULT_CANDIDATES = (
    *(Candidate(name, features) for name, features in FEATURE_SETS.items()),
    Candidate("tuned", tune=True),
)


def _train_candidate(
    candidate: Candidate,
    fit: FitFunction,
    split: TrainTestSplit,
    mart: DatedMart,
    warehouse: str,
) -> ChurnModel:
    """Fit on ``split.train``, validate on ``split.test``, then save and reload the model."""
    spark = mart.rows.sparkSession
    features = candidate.features
    settings = candidate.settings
    if candidate.tune:
        settings = select_best_settings(
            evaluate_param_grid(split, settings, features=features, fit=fit)
        )
    model = fit(split.train, settings, features)
    auc = compute_probability_metrics(model.score(split.test.rows), []).first().auc
    name = CANDIDATE_PREFIX + candidate.name
    save_model(
        spark, replace(model, vintage=mart.vintage, validation_auc=auc), warehouse, name
    )
    return load_model(spark, warehouse, name)


def promote_model(model: ChurnModel, mart: DatedMart, warehouse: str) -> DataFrame:
    """Evaluate ``model`` on the mart's holdout set, publish its scores and activate it.

    Activation happens last, so a failed run leaves the previous model active.
    """
    labelled = select_labelled_customers(mart.rows, model.features)
    _, activate_model = stage_model(
        model, labelled, hold_out(Examples.of(labelled)), warehouse
    )
    scores = publish_scores(model, mart, warehouse)
    activate_model()
    return scores


def model_promotion(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    candidates: Sequence[Candidate] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Fit and save candidate models, promote the best and score the portfolio with it.

    Selects the highest validation AUC, breaking ties by name. The test set affects neither
    training nor selection. Returns one prediction per candidate and customer.
    """
    names = [candidate.name for candidate in candidates]
    if (
        not names
        or len(set(names)) < len(names)
        or not all(map(str.isidentifier, names))
    ):
        raise ValueError(
            f"Candidates need distinct names of letters, digits and _, not {names}"
        )
    warehouse = job_folder(spark, target)
    mart = get_mart_as_of(spark, source, warehouse, as_of)
    features = [name for candidate in candidates for name in candidate.features]
    test_split = hold_out(Examples.of(select_labelled_customers(mart.rows, features)))
    validation_split = hold_out(test_split.train)
    require_both_classes(validation_split.train.sizes, "Fitting")
    require_both_classes(validation_split.test.sizes, "Validation")

    fit = make_cached_fit()
    fitted = map_concurrently(
        spark,
        lambda c: _train_candidate(c, fit, validation_split, mart, warehouse),
        candidates,
    )
    models = dict(zip(names, fitted, strict=True))
    best_name = min(models, key=lambda name: (-models[name].validation_auc, name))
    promote_model(models[best_name], mart, warehouse)

    split_label = (
        F.when(test_split.is_test, TEST)
        .when(validation_split.is_test, VALIDATION)
        .otherwise(FIT)
    )
    scored = mart.rows.withColumn("split", F.when(is_labelled(), split_label))
    for name, model in models.items():
        scored = model.score(scored, into=CANDIDATE_PREFIX + name)
    records = (
        {
            "candidate": name,
            **{column: F.col(column) for column in ("customer_id", LABEL, "split")},
            "n_features": len(model.features),
            PROBABILITY: F.col(CANDIDATE_PREFIX + name),
            "validation_auc": model.validation_auc,
            "in_use": name == best_name,
        }
        for name, model in models.items()
    )
    return scored.select(explode_records(records))


def _list_churn_models(spark: SparkSession, warehouse: str) -> list[str]:
    names = Location(spark, warehouse).children()
    return [
        n for n in names if n in (MODEL, TUNED_MODEL) or n.startswith(CANDIDATE_PREFIX)
    ]


def saved_models(spark: SparkSession, warehouse: str) -> DataFrame:
    """List every saved churn model with its features and settings, flagging the active one.

    ``model`` is the identifier used in published scores: the model's original name and version.
    """
    active_key = (MODEL, Versions(spark, warehouse, MODEL).current()["number"])
    rows = []
    for name in _list_churn_models(spark, warehouse):
        for manifest in Versions(spark, warehouse, name).history():
            key = (name, manifest["number"])
            notes = manifest["notes"]
            details = (
                notes["features"],
                json.dumps(notes["settings"]),
                notes.get("validation_auc"),
            )
            rows.append(
                (
                    *key,
                    format_saved_model_name(name, manifest),
                    *details,
                    key == active_key,
                )
            )
    return spark.createDataFrame(rows, _LISTING_SCHEMA)


def use_model(
    spark: SparkSession, warehouse: str, name: str = MODEL, version: int | None = None
) -> DataFrame:
    """Promote a model listed by `saved_models` without retraining, and score the published mart.

    Model reports then use that mart's holdout set. If the labelled customers have changed since
    the model was fitted, the holdout set may overlap with its training data.
    """
    if name not in _list_churn_models(spark, job_folder(spark, warehouse)):
        raise MissingModelError(f"No churn model is saved at {warehouse}/{name}")
    model = load_model(spark, warehouse, name, version)
    return promote_model(model, read_published_mart(spark, warehouse), warehouse)
