"""Support ticket volume and the impact of critical bugs on product usage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import month_index
from holdfast.functions.numbers import coalesce_zero, total
from holdfast.operators.skew import salted_join
from holdfast.plans.mart import is_critical, summarise_usage
from holdfast.plans.staging import stg_customers, stg_tickets, stg_usage
from holdfast.sources.scratch import materialize

UNKNOWN_PLAN = "unknown"


def ticket_trends(spark: SparkSession, source: str) -> DataFrame:
    """Count monthly tickets by plan and type, with critical bugs and month-over-month change."""
    per_customer = (
        stg_tickets(spark, source)
        .dropna(subset="opened_at")
        .groupBy(
            "customer_id", F.trunc("opened_at", "month").alias("month"), "ticket_type"
        )
        .agg(
            F.count("*").alias("n_tickets"),
            F.count_if(is_critical()).alias("n_critical"),
        )
    )
    monthly = (
        per_customer.join(stg_customers(spark, source), "customer_id", "left")
        .groupBy(
            "month",
            F.coalesce("plan", F.lit(UNKNOWN_PLAN)).alias("plan"),
            "ticket_type",
        )
        .agg(
            F.sum("n_tickets").alias("n_tickets"),
            F.sum("n_critical").alias("n_critical"),
            F.count("customer_id").alias("n_customers"),
        )
    )
    window = Window.partitionBy("plan", "ticket_type").orderBy(month_index("month"))
    prev_month_tickets = coalesce_zero(
        F.sum("n_tickets").over(window.rangeBetween(-1, -1))
    )
    return monthly.withColumn("change", F.col("n_tickets") - prev_month_tickets)


def add_usage_around_events(
    events: DataFrame, usage: DataFrame, event_date_col: str, days: int
) -> DataFrame:
    """Add the customer's log count and minutes for the ``days`` before and after each event.

    Distinct event dates are range-joined to daily usage totals using date buckets as wide as the
    range. Each event date's range overlaps at most two buckets, which bounds the join fan-out
    regardless of account size.
    """
    event_keys = ["customer_id", event_date_col]

    def date_bucket(date_col: str, offset_days: int = 0) -> Column:
        return F.floor((F.unix_date(date_col) + offset_days) / (2 * days + 1))

    daily = summarise_usage(
        usage.dropna(subset="log_date"), ["customer_id", "log_date"]
    )
    buckets = F.explode(
        F.sequence(
            date_bucket(event_date_col, -days), date_bucket(event_date_col, days)
        )
    )
    offset = F.datediff("log_date", event_date_col)
    periods = {"before": offset.between(-days, -1), "after": offset.between(1, days)}
    measures = {
        f"{name}_{period}": total(F.when(in_period, F.col(column)))
        for name, column in (("logs", "n_logs"), ("minutes", "minutes"))
        for period, in_period in periods.items()
    }
    event_usage = (
        events.select(event_keys)
        .distinct()
        .withColumn("block", buckets)
        .join(
            daily.withColumn("block", date_bucket("log_date")),
            ["customer_id", "block"],
            "left",
        )
        .groupBy(event_keys)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    return salted_join(events, event_usage, event_keys, "inner").select(
        *events.columns, *measures
    )


def usage_around_critical_tickets(
    spark: SparkSession, source: str, days: int = 14
) -> DataFrame:
    """Return the customer's product usage in the ``days`` before and after each critical bug."""
    critical_tickets = stg_tickets(spark, source).where(is_critical())
    events = materialize(
        critical_tickets.select("ticket_id", "customer_id", "opened_at").dropna()
    )
    return add_usage_around_events(events, stg_usage(spark, source), "opened_at", days)
