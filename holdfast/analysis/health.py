"""Rule-based account scoring: a health score from 0 to 100 and inactivity-based churn risk.

Unlike the churn model, these rules need no labels or training. Each account is scored
independently, and an account manager can reproduce the result by hand.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.labels import churn_rate
from holdfast.functions.numbers import clamp, total
from holdfast.functions.risk import risk_columns
from holdfast.plans.mart import build_mart_from_raw, open_mart
from holdfast.sources.inputs import has_table, read_raw
from holdfast.sources.schemas import USAGE

_DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class HealthRules:
    """Thresholds, decay rates and weights for the health score and its three components."""

    full_logins_per_month: float = 8.0
    full_features: float = 8.0
    recency_half_life_days: float = 14.0
    recent_ticket_burden: float = 0.25
    usage_weight: float = 0.35
    support_weight: float = 0.20
    recency_weight: float = 0.45
    healthy_from: float = 70.0
    watch_from: float = 40.0


DEFAULT_RULES = HealthRules()


def score_health(mart_df: DataFrame, rules: HealthRules = DEFAULT_RULES) -> DataFrame:
    """Add three component scores, their weighted mean ``health_score``, and a ``health_band``.

    * ``usage_score``: logins per month of tenure and breadth of feature usage, weighted equally.
    * ``support_score``: 100 divided by one plus a penalty for critical bugs and recent tickets.
    * ``recency_score``: decays exponentially with days since the last login. A future-dated last
      login is invalid and does not reflect actual usage, so it scores zero.
    """
    tenure_months = (
        F.greatest("customer_tenure_days", F.lit(_DAYS_PER_MONTH)) / _DAYS_PER_MONTH
    )
    frequency = clamp(
        F.col("total_logins") / tenure_months / rules.full_logins_per_month, 0.0, 1.0
    )
    breadth = clamp(F.col("distinct_features_used") / rules.full_features, 0.0, 1.0)
    penalty = (
        mart_df.total_critical_tickets
        + rules.recent_ticket_burden * mart_df.tickets_last_30d
    )
    inactive_days = F.col("days_since_last_login")
    recency_decay = F.pow(0.5, inactive_days / rules.recency_half_life_days)
    components = {
        "usage_score": 50 * (frequency + breadth),
        "support_score": 100 / (1 + penalty),
        "recency_score": F.when(inactive_days >= 0, 100 * recency_decay).otherwise(0.0),
    }
    weights = (rules.usage_weight, rules.support_weight, rules.recency_weight)
    mean = sum(
        w * F.col(name) for w, name in zip(weights, components, strict=True)
    ) / sum(weights)
    score = F.col("health_score")
    band = (
        F.when(score >= rules.healthy_from, "healthy")
        .when(score >= rules.watch_from, "watch")
        .otherwise("at_risk")
    )
    return (
        mart_df.withColumns(components)
        .withColumn("health_score", mean)
        .withColumn("health_band", band)
    )


def _load_mart_without_future_logs(
    spark: SparkSession, source: str, as_of: date
) -> DataFrame:
    """Build the mart without logs dated after ``as_of``, as even one would mask inactivity.

    Filtering requires the raw logs. If the source only has a published mart, return it unchanged.
    """
    if not has_table(spark, source, USAGE):
        return open_mart(spark, source, as_of)
    raw = read_raw(spark, source)
    log_date = F.col("data_log")
    return build_mart_from_raw(
        raw._replace(usage=raw.usage.where(log_date.isNull() | (log_date <= as_of))),
        as_of,
    )


def health_score(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's health score with its usage, support and recency components."""
    score_cols = [
        "usage_score",
        "support_score",
        "recency_score",
        "health_score",
        "health_band",
    ]
    scored_df = score_health(
        _load_mart_without_future_logs(spark, source, as_of), rules
    )
    return scored_df.select("customer_id", "plan", "mrr", *score_cols)


def health_band_outcomes(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate customers, revenue and observed churn by health band to validate the rules."""
    scored_df = score_health(
        _load_mart_without_future_logs(spark, source, as_of), rules
    )
    return scored_df.groupBy("health_band").agg(
        F.count("*").alias("n_customers"),
        F.avg("health_score").alias("mean_score"),
        total("mrr").alias("total_mrr"),
        churn_rate().alias("churn_rate_pct"),
    )


def risk_bands(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    lost_after_days: int = 60,
) -> DataFrame:
    """Assign each customer a rule-based risk band and action; risk is linear in inactive days."""
    risk = clamp(F.col("days_since_last_login") / lost_after_days, 0.0, 1.0)
    risk_df = open_mart(spark, source, as_of).select(
        "customer_id", risk.alias("churn_probability")
    )
    return risk_df.withColumns(risk_columns(F.col("churn_probability")))
