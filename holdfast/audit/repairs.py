"""Recovery of values that staging leaves null or undefined, using the rest of the row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.money import parse_amount, parse_brazilian_amount
from holdfast.operators.reshape import update_where
from holdfast.plans import staging
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import CUSTOMERS

# The minimum and maximum monthly price of each plan.
PLAN_PRICE_RANGES = {"basic": (50, 150), "pro": (200, 500), "enterprise": (1000, 5000)}


def infer_plans(customers: DataFrame) -> DataFrame:
    """Impute undefined plans of staged customers by matching their MRR to a plan's price range."""
    mrr = F.col("mrr")
    inferred_plan = F.coalesce(
        *(
            F.when(mrr.between(*bounds), plan)
            for plan, bounds in PLAN_PRICE_RANGES.items()
        )
    )
    is_inferable = (F.col("plan") == staging.UNDEFINED_PLAN) & inferred_plan.isNotNull()
    flagged_customers = customers.withColumn("overwritten", is_inferable)
    return update_where(flagged_customers, F.col("overwritten"), "plan", inferred_plan)


def plan_overwrite_from_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Return every staged customer's plan, inferred from MRR where it was undefined."""
    customers = infer_plans(staging.stg_customers(spark, source))
    return customers.select("customer_id", "mrr", "plan", "overwritten")


def mrr_recovery(spark: SparkSession, source: str) -> DataFrame:
    """List customers staged with null MRR, recovering amounts written in Brazilian notation."""
    mrr_raw = F.col("mrr_raw")
    is_unparsed = staging.is_valid_customer() & parse_amount(mrr_raw).isNull()
    recovered_mrr = parse_brazilian_amount(mrr_raw).alias("recovered_mrr")
    customers = read_source(spark, source, CUSTOMERS).where(is_unparsed)
    return customers.select(
        F.col("id_cliente").alias("customer_id"), mrr_raw, recovered_mrr
    )
