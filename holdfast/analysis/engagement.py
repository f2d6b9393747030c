"""Product usage metrics over time.

Logs are aggregated to one row per customer and day, month or feature before any customer join or
window function. This limits skew: row counts per account are bounded regardless of log volume.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.dates import month_index
from holdfast.functions.labels import churn_rate
from holdfast.functions.numbers import percent, safe_divide, total
from holdfast.operators.reshape import union_by_name
from holdfast.plans.mart import summarise_usage
from holdfast.plans.staging import read_customers_with_labels, stg_customers, stg_usage

TRAILING_DAYS = (1, 7, 30)
TREND_DAYS = 30


def get_active_days(
    usage_df: DataFrame, customers_df: DataFrame, as_of: date
) -> DataFrame:
    """Return each customer's active dates up to ``as_of``, with the next one as ``next_use``."""
    next_use = F.lead("log_date").over(
        Window.partitionBy("customer_id").orderBy("log_date")
    )
    return (
        usage_df.where(F.col("log_date") <= as_of)
        .select("customer_id", "log_date")
        .distinct()
        .join(customers_df.select("customer_id"), "customer_id")
        .withColumn("next_use", next_use)
    )


def cohort_retention(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of each contract-month cohort that is active in each month since."""
    cohorts_df = (
        stg_customers(spark, source)
        .dropna(subset="contract_date")
        .select("customer_id", F.trunc("contract_date", "month").alias("cohort_month"))
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months_df = (
        stg_usage(spark, source)
        .where(F.col("log_date") <= as_of)
        .select("customer_id", F.trunc("log_date", "month").alias("month"))
        .distinct()
    )
    months_since = month_index("month") - month_index("cohort_month")
    return (
        active_months_df.join(cohorts_df, "customer_id")
        .where(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
        .join(cohort_sizes_df, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "n_active")
        .withColumn("retention_pct", percent("n_active", "cohort_size"))
    )


def active_customers_daily(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active customer counts for the last ``days`` days.

    On any date, a customer is counted once through its latest active day, which avoids distinct
    counts over overlapping windows. Active days are aggregated by how long they remain the latest,
    and only those counts are exploded across dates.
    """
    max_window_days = max(TRAILING_DAYS)
    start_date = as_of - timedelta(days=days - 1)
    log_date, age = F.col("log_date"), F.col("age")
    usage_df = stg_usage(spark, source).where(
        log_date > start_date - timedelta(days=max_window_days)
    )
    days_as_latest = F.least(F.datediff("next_use", log_date), F.lit(max_window_days))
    exploded_df = (
        get_active_days(usage_df, stg_customers(spark, source), as_of)
        .groupBy(log_date, days_as_latest.alias("latest_for"))
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1)))
        .withColumn("day", F.date_add(log_date, age))
        .where(F.col("day").between(start_date, as_of))
    )
    date_spine_df = spark.range(0, days, 1, 1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    active_aggs = (
        total(F.when(age < n, F.col("count"))).alias(f"active_{n}d")
        for n in TRAILING_DAYS
    )
    daily_df = (
        union_by_name([exploded_df, date_spine_df]).groupBy("day").agg(*active_aggs)
    )
    return daily_df.withColumn("stickiness", safe_divide("active_1d", "active_30d"))


def feature_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Compute usage, adoption rate and churn rate by plan and product feature."""
    # Safe to broadcast: there are at most four plans after staging.
    plan_sizes_df = (
        stg_customers(spark, source)
        .groupBy("plan")
        .agg(F.count("*").alias("plan_size"))
    )
    return (
        summarise_usage(stg_usage(spark, source).dropna(subset="feature_used"))
        .join(read_customers_with_labels(spark, source), "customer_id")
        .groupBy("plan", "feature_used")
        .agg(
            F.sum("n_logs").alias("n_logs"),
            total("minutes").alias("total_minutes"),
            F.count("*").alias("n_customers"),
            churn_rate().alias("churn_rate_pct"),
        )
        .join(F.broadcast(plan_sizes_df), "plan")
        .select(
            "plan",
            "feature_used",
            "n_logs",
            "total_minutes",
            "n_customers",
            percent("n_customers", "plan_size").alias("adoption_pct"),
            "churn_rate_pct",
        )
    )


def usage_trend(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each customer's last 30 days with the prior 30 to detect declining usage.

    Each period's active days are encoded as an integer bitmask, which gives an exact distinct count
    in the same aggregation that sums the minutes.
    """
    age = F.datediff(F.lit(as_of), "log_date")
    day_bit = F.call_function("shiftleft", F.lit(1), age % TREND_DAYS)
    periods = {"recent": age < TREND_DAYS, "prior": age >= TREND_DAYS}
    day_aggs = {
        f"{p}_days": F.bit_count(F.bit_or(F.when(c, day_bit)))
        for p, c in periods.items()
    }
    minute_aggs = {
        f"{p}_minutes": F.sum(F.when(c, F.col("minutes_on_feature")))
        for p, c in periods.items()
    }
    metrics_df = (
        stg_usage(spark, source)
        .where(
            F.col("log_date").between(as_of - timedelta(days=2 * TREND_DAYS - 1), as_of)
        )
        .groupBy("customer_id")
        .agg(
            *(
                expr.cast("bigint").alias(name)
                for name, expr in (day_aggs | minute_aggs).items()
            )
        )
    )
    trend_cols = {
        "minutes_ratio": F.when(F.col("prior_minutes") > 0, safe_divide(*minute_aggs)),
        "went_silent": (F.col("prior_days") > 0) & (F.col("recent_days") == 0),
    }
    customers_df = stg_customers(spark, source).select("customer_id")
    return (
        customers_df.join(metrics_df, "customer_id", "left")
        .fillna(0)
        .withColumns(trend_cols)
    )
