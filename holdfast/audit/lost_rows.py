"""Raw rows excluded from the mart, with rejection reasons and row count reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import total
from holdfast.operators.concurrency import map_concurrently
from holdfast.operators.dedup import find_duplicate_rows, subtract_rows
from holdfast.operators.reshape import (
    explode_records,
    create_category_df,
    union_by_name,
)
from holdfast.operators.skew import lookup_join
from holdfast.plans import staging
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import CUSTOMERS, TICKETS, USAGE, id_column
from holdfast.sources.scratch import job_folder, materialize
from holdfast.sources.tables import publish

OUTCOMES = ("dropped_in_staging", "unknown_customer", "customer_dropped", "in_mart")


def orphan_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return usage logs with no matching customer, flagging those that pass staging.

    Ids are matched against the raw customers, since an account dropped for invalid revenue still
    exists. The logs are then joined to the unknown ids, which are far fewer than the known ones.
    """
    logs = read_source(spark, source, USAGE)
    customers = read_source(spark, source, CUSTOMERS)
    unknown_ids = (
        logs.select("id_cliente").distinct().join(customers, "id_cliente", "left_anti")
    )
    unknown_lookup = materialize(unknown_ids.withColumn("unknown", F.lit(True)))
    flagged_logs = lookup_join(logs, unknown_lookup, ["id_cliente"], "left")
    orphans = flagged_logs.where(F.col("unknown") | F.isnull("id_cliente"))
    renamed_cols = (F.col(raw).alias(name) for raw, name in staging.USAGE_NAMES.items())
    return orphans.select(*renamed_cols, staging.is_valid_log().alias("passes_staging"))


def duplicate_tickets(spark: SparkSession, source: str) -> DataFrame:
    """List duplicated ticket ids and summarise how their rows differ."""
    duplicates = find_duplicate_rows(
        read_source(spark, source, TICKETS), ["id_chamado"]
    )
    versions = duplicates.groupBy(duplicates.columns).count()
    return versions.groupBy(F.col("id_chamado").alias("ticket_id")).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.count_distinct("id_cliente").alias("n_customers"),
        F.min("data_abertura").alias("first_opened"),
        F.max("data_abertura").alias("last_opened"),
    )


def rejected_customers(raw: DataFrame) -> DataFrame:
    reason = F.when(F.col("mrr_raw").isNull(), "null_mrr").otherwise("invalid_mrr")
    return raw.where(~staging.is_valid_customer()).withColumn("reason", reason)


def rejected_tickets(raw: DataFrame) -> DataFrame:
    duplicates = materialize(find_duplicate_rows(raw, ["id_chamado"]))
    rejects = subtract_rows(duplicates, staging.earliest_copies(duplicates))
    return rejects.withColumn("reason", F.lit("duplicate_ticket"))


def rejected_logs(raw: DataFrame) -> DataFrame:
    reason = F.when(F.col("id_cliente").isNull(), "null_customer").otherwise(
        "bad_id_pattern"
    )
    return raw.where(~staging.is_valid_log()).withColumn("reason", reason)


def staging_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that staging rejects and return a combined list of them.

    Each raw table gets a ``<name>_rejects`` table under ``target``, holding the full rows and
    their rejection reasons.
    """
    target = job_folder(spark, target)
    tables = {
        CUSTOMERS: (rejected_customers, "data_contrato"),
        TICKETS: (rejected_tickets, "data_abertura"),
        USAGE: (rejected_logs, "data_log"),
    }

    def quarantine(name: str) -> DataFrame:
        find_rejects, date_col = tables[name]
        rejects = publish(
            find_rejects(read_source(spark, source, name)), target, f"{name}_rejects"
        )
        return rejects.select(
            F.lit(name).alias("source_table"),
            F.col(id_column(name)).alias("record_key"),
            F.col("id_cliente").alias("customer_id"),
            F.col(date_col).alias("record_date"),
            "reason",
        )

    return union_by_name(map_concurrently(spark, quarantine, tables))


def mart_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile raw logs, minutes and tickets by outcome; ``in_mart`` equals the mart's totals."""
    dropped, unknown, customer_dropped, in_mart = OUTCOMES
    known_outcome = F.when(staging.is_valid_customer(), in_mart).otherwise(
        customer_dropped
    )
    accounts = read_source(spark, source, CUSTOMERS).select(
        "id_cliente", known_outcome.alias("fate")
    )
    customer_outcome = F.coalesce("fate", F.lit(unknown))

    logs = (
        read_source(spark, source, USAGE)
        .groupBy("id_cliente")
        .agg(F.count("*").alias("n_rows"), F.sum("minutos_na_feature").alias("minutes"))
        .join(accounts, "id_cliente", "left")
        .withColumn(
            "outcome",
            F.when(staging.is_valid_log(), customer_outcome).otherwise(dropped),
        )
    )
    ticket_outcomes = [
        {"outcome": customer_outcome, "n_rows": F.col("kept")},
        {"outcome": dropped, "n_rows": F.col("copies") - F.col("kept")},
    ]
    tickets = (
        staging.deduplicate_with_counts(read_source(spark, source, TICKETS))
        .groupBy("id_cliente")
        .agg(F.count("*").alias("kept"), F.sum("copies").alias("copies"))
        .join(accounts, "id_cliente", "left")
        .select(explode_records(ticket_outcomes))
    )

    def aggregate_by_outcome(table: str, df: DataFrame, minutes: Column) -> DataFrame:
        return (
            union_by_name([df, create_category_df(spark, "outcome", OUTCOMES)])
            .groupBy(F.lit(table).alias("source_table"), "outcome")
            .agg(total("n_rows").alias("n_rows"), minutes.alias("minutes"))
        )

    return union_by_name(
        [
            aggregate_by_outcome(USAGE, logs, total("minutes")),
            aggregate_by_outcome(TICKETS, tickets, F.lit(None).cast("bigint")),
        ]
    )
