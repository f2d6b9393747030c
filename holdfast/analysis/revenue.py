"""Monthly recurring revenue (MRR) analysis: portfolio KPIs, MRR movements and plan migrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.labels import churn_rate, is_churned, is_labelled
from holdfast.functions.numbers import total
from holdfast.ingest.records import get_delivered_rows
from holdfast.operators.reshape import (
    create_category_df,
    explode_literals,
    union_by_name,
)
from holdfast.plans.mart import open_accounts
from holdfast.plans.staging import clean_customers
from holdfast.sources.inputs import VERSION_COLUMNS, latest_versions, read_source
from holdfast.sources.schemas import CUSTOMERS, LANDING

ALL_PLANS = "all"
MOVEMENTS = ("new", "dropped", "unknown", "expansion", "contraction", "unchanged")


def portfolio_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Summarise customer counts, MRR and churn, per plan and overall."""
    exploded_df = open_accounts(spark, source).withColumn(
        "plan", explode_literals([F.col("plan"), ALL_PLANS])
    )
    return (
        union_by_name([exploded_df, create_category_df(spark, "plan", [ALL_PLANS])])
        .groupBy("plan")
        .agg(
            F.count("customer_id").alias("n_customers"),
            F.count_if(is_labelled()).alias("n_labelled"),
            F.count_if(is_churned()).alias("n_churned"),
            churn_rate().alias("churn_rate_pct"),
            total("mrr").alias("total_mrr"),
            total(F.when(is_churned(), F.col("mrr"))).alias("churned_mrr"),
            F.avg("mrr").alias("avg_mrr"),
        )
    )


def _compare_customer_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return each staged customer's plan and MRR before and after upserting the landing records.

    The before or after columns are null if the customer is absent on that side.
    """

    def select_plan_and_mrr(raw_df: DataFrame, suffix: str) -> DataFrame:
        columns = (F.col(name).alias(f"{name}_{suffix}") for name in ("plan", "mrr"))
        return clean_customers(raw_df).select("customer_id", *columns)

    existing_df = read_source(spark, source, CUSTOMERS)
    incoming_df = get_delivered_rows(
        read_source(spark, source, LANDING), CUSTOMERS, *VERSION_COLUMNS
    )
    merged_df = latest_versions(union_by_name([existing_df, incoming_df]))
    return select_plan_and_mrr(existing_df, "before").join(
        select_plan_and_mrr(merged_df, "after"), "customer_id", "full"
    )


def _aggregate_revenue_bridge(customers_df: DataFrame, *group_cols: str) -> DataFrame:
    sums = (total(name).alias(name) for name in ("mrr_before", "mrr_after"))
    return customers_df.groupBy(*group_cols).agg(
        F.count("customer_id").alias("n_customers"), *sums
    )


def mrr_movements(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the MRR impact of incoming customer records by movement type."""
    mrr_before = F.col("mrr_before")
    mrr_after = F.col("mrr_after")
    movement = (
        F.when(F.isnull("plan_before"), "new")
        .when(F.isnull("plan_after"), "dropped")
        .when(mrr_before.isNull() | mrr_after.isNull(), "unknown")
        .when(mrr_after > mrr_before, "expansion")
        .when(mrr_after < mrr_before, "contraction")
        .otherwise("unchanged")
    )
    customers_df = _compare_customer_revenue(spark, source).withColumn(
        "movement", movement
    )
    return _aggregate_revenue_bridge(
        union_by_name([customers_df, create_category_df(spark, "movement", MOVEMENTS)]),
        "movement",
    )


def plan_migrations(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate customer counts and MRR by plan before and after applying incoming records.

    A null plan means no staged account: ``plan_before`` is null for new customers and
    ``plan_after`` for dropped ones.
    """
    return _aggregate_revenue_bridge(
        _compare_customer_revenue(spark, source), "plan_before", "plan_after"
    )
