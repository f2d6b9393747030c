"""Customer lifecycle analysis: time to activation and reactivation after inactivity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.analysis.engagement import get_active_days
from holdfast.functions.dates import days_between
from holdfast.functions.labels import churn_rate
from holdfast.plans.staging import read_customers_with_labels, stg_customers, stg_usage

# Activation buckets and their inclusive upper bounds, in days from contract to first use.
ACTIVATION_WINDOW_DAYS = {"first_week": 7, "first_month": 30}


def onboarding_outcomes(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute churn rate by plan and time from contract to first use.

    Customers without a contract by ``as_of`` are excluded. Logs dated before the contract are
    treated as invalid and do not count as activation.
    """
    customers_df = read_customers_with_labels(spark, source).where(
        F.col("contract_date") <= as_of
    )
    usage_df = stg_usage(spark, source).where(F.col("log_date") <= as_of)
    tenure_days = days_between("contract_date", "log_date")
    days_to_start = F.col("wait")
    cases = (
        F.when(days_to_start <= limit, name)
        for name, limit in ACTIVATION_WINDOW_DAYS.items()
    )
    bucket = F.coalesce(
        *cases, F.when(days_to_start.isNull(), "not_yet").otherwise("later")
    )
    return (
        customers_df.join(
            usage_df.select("customer_id", "log_date").distinct(), "customer_id", "left"
        )
        .groupBy("customer_id", "plan", "churn_status")
        .agg(F.min(F.when(tenure_days >= 0, tenure_days)).alias("wait"))
        .groupBy("plan", bucket.alias("started"))
        .agg(
            F.count("*").alias("n_customers"),
            F.avg(days_to_start).alias("mean_days_to_start"),
            churn_rate().alias("churn_rate_pct"),
        )
    )


def silence_survival(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the probability that inactivity exceeds each duration, to set alert thresholds.

    Uses the Kaplan-Meier estimator over all gaps between active days, with gaps still open at
    ``as_of`` right-censored. Returns one row per gap length, so the result size is bounded by the
    date range.
    """
    active_days_df = get_active_days(
        stg_usage(spark, source), stg_customers(spark, source), as_of
    )
    gap_days = days_between("log_date", F.coalesce("next_use", F.lit(as_of))).alias(
        "silent_days"
    )
    gaps_df = active_days_df.groupBy(gap_days).agg(
        F.count("next_use").alias("n_ended"),
        F.count_if(F.isnull("next_use")).alias("n_open"),
    )
    n_at_risk = F.sum(gaps_df.n_ended + gaps_df.n_open).over(
        Window.orderBy(F.desc("silent_days"))
    )
    survival = F.product(1 - F.col("return_rate")).over(Window.orderBy("silent_days"))
    return (
        gaps_df.where(F.col("silent_days") > 0)
        .withColumn("n_reached", n_at_risk)
        .withColumn("return_rate", F.col("n_ended") / F.col("n_reached"))
        .withColumn("survival", survival)
    )
