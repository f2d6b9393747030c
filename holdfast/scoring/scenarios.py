"""Validation and scoring of scenarios entered manually by account managers."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.risk import risk_band, risk_columns
from holdfast.ml.features import MODEL_FEATURES, fill_missing_features
from holdfast.ml.model import PROBABILITY, ChurnModel, load_model
from holdfast.ml.training import ensure_trained_warehouse
from holdfast.operators.concurrency import run_concurrently
from holdfast.operators.skew import salted_join
from holdfast.scoring.portfolio import load_model_and_mart
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import SCENARIOS
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import publish

SCORED_SCENARIOS = "scenario_scores"
REJECTED_SCENARIOS = "scenario_rejects"

# Defaults for null inputs, representing a typical customer.
DEFAULT_INPUTS = {
    "mrr": 500.0,
    "customer_tenure_days": 365,
    "total_tickets": 10,
    "total_critical_tickets": 1,
    "tickets_last_30d": 2,
    "total_logins": 150,
    "total_minutes": 5000,
    "avg_session_minutes": 30.0,
    "distinct_features_used": 5,
    "days_since_last_login": 7,
}


def _inputs_with_defaults() -> dict[str, Column]:
    return {
        name: F.coalesce(name, F.lit(default))
        for name, default in DEFAULT_INPUTS.items()
    }


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and a ``reason`` naming the first negative, NaN or infinite input."""
    # Spark sorts NaN above infinity, so one comparison catches both.
    violations = (
        F.when((F.col(n) < 0) | (F.col(n) >= math.inf), n) for n in MODEL_FEATURES
    )
    with_reason = scenarios.withColumn("reason", F.coalesce(*violations))
    return with_reason.withColumn("accepted", F.col("reason").isNull())


def evaluate_scenarios(model: ChurnModel, scenarios: DataFrame) -> DataFrame:
    """Return each scenario's churn risk or rejection reason, for batch or streaming input."""
    if missing := [name for name in model.features if name not in DEFAULT_INPUTS]:
        raise ValueError(
            f"The model in use needs inputs that scenarios lack: {', '.join(missing)}"
        )
    scored = model.score(validate_scenarios(scenarios), inputs=_inputs_with_defaults())
    probability = F.when(F.col("accepted"), F.col(PROBABILITY)).alias(PROBABILITY)
    results = scored.select("scenario_id", "accepted", "reason", probability)
    return results.withColumns(risk_columns(F.col(PROBABILITY)))


def publish_rejected_scenarios(scenarios: DataFrame, target: str) -> DataFrame:
    """Publish the rejected scenarios with their original inputs and rejection reason."""
    rejected = validate_scenarios(scenarios).where(~F.col("accepted")).drop("accepted")
    return publish(rejected, target, REJECTED_SCENARIOS)


def score_scenarios(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Publish the saved model's scores for the accepted scenarios, and quarantine the rest."""
    model = load_model(spark, warehouse)
    scenarios = read_source(spark, source, SCENARIOS)
    scored = (
        evaluate_scenarios(model, scenarios)
        .where("accepted")
        .drop("accepted", "reason")
    )
    published, _ = run_concurrently(
        spark,
        lambda: publish(scored, warehouse, SCORED_SCENARIOS),
        lambda: publish_rejected_scenarios(scenarios, warehouse),
    )
    return published


def score_what_if(
    model: ChurnModel, scenarios: DataFrame, mart: DataFrame
) -> DataFrame:
    """Score each accepted scenario's customer with and without the scenario's feature overrides.

    Null inputs fall back to the customer's actual values. Scenarios with no matching customer in
    the mart have no baseline and are dropped.
    """
    valid_scenarios = validate_scenarios(scenarios).where(
        F.col("accepted") & F.col("customer_id").isNotNull()
    )
    matched_customers = mart.join(
        valid_scenarios.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    features = F.struct(*model.features).alias("actual")
    base_scores = model.score(
        fill_missing_features(matched_customers, model.features), "base_probability"
    )
    customers = base_scores.select("customer_id", "base_probability", features)
    joined = salted_join(valid_scenarios, customers, ["customer_id"], "inner")

    actual = {name: F.col("actual")[name] for name in model.features}
    scenario_inputs = actual | {
        n: F.coalesce(n, actual[n]) for n in actual if n in DEFAULT_INPUTS
    }
    scored = model.score(joined, "scenario_probability", scenario_inputs)
    base_probability = F.col("base_probability")
    scenario_probability = F.col("scenario_probability")
    return scored.select(
        "scenario_id",
        "customer_id",
        sum(
            (scenario_inputs[name] != actual[name]).cast("int") for name in actual
        ).alias("n_changed"),
        base_probability,
        scenario_probability,
        (scenario_probability - base_probability).alias("delta"),
        risk_band(base_probability).alias("base_band"),
        risk_band(scenario_probability).alias("scenario_band"),
    )


def scenario_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fill each scenario's null inputs with defaults, or reject it if an input is invalid."""
    scenarios = read_source(spark, source, SCENARIOS)
    publish_rejected_scenarios(scenarios, job_folder(spark, target))
    n_defaulted = sum(F.col(name).isNull().cast("int") for name in DEFAULT_INPUTS)
    inputs = (
        F.when(F.col("accepted"), v).alias(name)
        for name, v in _inputs_with_defaults().items()
    )
    return validate_scenarios(scenarios).select(
        "scenario_id", "accepted", "reason", n_defaulted.alias("n_defaulted"), *inputs
    )


def scenario_scoring(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a churn probability, risk band and recommended action for each valid scenario."""
    return score_scenarios(
        spark, source, ensure_trained_warehouse(spark, source, target)
    )


def what_if_scoring(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute how each scenario's inputs would change its customer's churn risk."""
    model, mart = load_model_and_mart(spark, source, target, as_of)
    return score_what_if(model, read_source(spark, source, SCENARIOS), mart)
