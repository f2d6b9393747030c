"""Staging layer: rename raw columns to canonical names, normalise categories and parse amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.money import parse_amount
from holdfast.functions.text import canonicalize
from holdfast.operators.dedup import keep_first_per_key
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import CUSTOMERS, LABELS, TICKETS, USAGE

# Canonical plans and ticket types with their accepted spellings, trimmed and in lower case.
PLAN_SPELLINGS = {
    "basic": ("basic", "básico"),
    "pro": ("pro", "proo"),
    "enterprise": ("enterprise",),
}
TICKET_TYPE_SPELLINGS = {
    "bug": ("bug crítico", "bug critico", "bug"),
    "question": ("dúvida",),
    "feature_request": ("solicitação feature", "solicitação"),
}

# Fallback values for a missing or unrecognised plan, ticket type or priority.
UNDEFINED_PLAN = "undefined"
OTHER_TICKET_TYPE = "other"
UNDEFINED_PRIORITY = "Não Definida"

# The billing system's sentinel for invalid revenue, and the required customer ID prefix.
INVALID_MRR = "Inválido"
CUSTOMER_ID_PREFIX = "cli"

# Ticket deduplication keeps the first row when ordered by these raw columns, nulls first.
TICKET_PRECEDENCE = ("data_abertura", "id_cliente", "tipo_chamado", "prioridade")

USAGE_NAMES = {
    "id_log": "usage_log_id",
    "id_cliente": "customer_id",
    "data_log": "log_date",
    "feature_usada": "feature_used",
    "minutos_na_feature": "minutes_on_feature",
}


def staged_plan(text: Column) -> Column:
    return canonicalize(text, PLAN_SPELLINGS, UNDEFINED_PLAN)


def staged_ticket_type(text: Column) -> Column:
    return canonicalize(text, TICKET_TYPE_SPELLINGS, OTHER_TICKET_TYPE)


def fill_missing_priority(text: Column) -> Column:
    return F.coalesce(text, F.lit(UNDEFINED_PRIORITY))


def is_valid_customer() -> Column:
    """Return whether a raw customer's MRR is present and not marked invalid. Never null."""
    return F.col("mrr_raw").isNotNull() & (F.col("mrr_raw") != INVALID_MRR)


def is_valid_log() -> Column:
    """Return whether a raw log's customer ID is the prefix plus a non-empty suffix. Never null.

    Unlike the equivalent ``LIKE 'cli_%'``, this predicate is pushed down to the Parquet reader.
    """
    customer_id = F.col("id_cliente")
    return (
        customer_id.isNotNull()
        & customer_id.startswith(CUSTOMER_ID_PREFIX)
        & (customer_id != CUSTOMER_ID_PREFIX)
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Stage customers, dropping rows with null or sentinel MRR. Unparseable MRR becomes null."""
    return raw.where(is_valid_customer()).select(
        F.col("id_cliente").alias("customer_id"),
        F.col("nome_empresa").alias("company_name"),
        F.col("data_contrato").alias("contract_date"),
        staged_plan(F.col("plano")).alias("plan"),
        parse_amount(F.col("mrr_raw")).alias("mrr"),
    )


def earliest_copies(raw: DataFrame) -> DataFrame:
    """Deduplicate raw tickets, keeping the first row per ticket by :data:`TICKET_PRECEDENCE`."""
    return keep_first_per_key(raw, ["id_chamado"], TICKET_PRECEDENCE)


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate like :func:`earliest_copies` and count ``copies``, with streaming support."""
    earliest = F.min(F.struct(*TICKET_PRECEDENCE)).alias("earliest")
    tickets = raw.groupBy("id_chamado").agg(earliest, F.count("*").alias("copies"))
    return tickets.select("id_chamado", "earliest.*", "copies")


def ticket_columns() -> list[Column]:
    """Return the expressions that map a raw ticket to the staging schema."""
    return [
        F.col("id_chamado").alias("ticket_id"),
        F.col("id_cliente").alias("customer_id"),
        F.col("data_abertura").alias("opened_at"),
        staged_ticket_type(F.col("tipo_chamado")).alias("ticket_type"),
        fill_missing_priority(F.col("prioridade")).alias("priority"),
    ]


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Deduplicate and stage tickets, taking all fields from each ticket's earliest record."""
    return earliest_copies(raw).select(ticket_columns())


def clean_usage(raw: DataFrame) -> DataFrame:
    """Stage logs with a well-formed customer ID, keeping unknown customers and duplicates."""
    return (
        raw.where(is_valid_log()).select(*USAGE_NAMES).withColumnsRenamed(USAGE_NAMES)
    )


def clean_labels(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("id_cliente").alias("customer_id"), "churn_status")


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with a canonical plan and numeric MRR."""
    return clean_customers(read_source(spark, source, CUSTOMERS))


def stg_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated support tickets with a canonical type and non-null priority."""
    return clean_tickets(read_source(spark, source, TICKETS))


def stg_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return product usage logs with a well-formed customer ID."""
    return clean_usage(read_source(spark, source, USAGE))


def stg_churn(spark: SparkSession, source: str) -> DataFrame:
    """Return churn labels with canonical column names."""
    return clean_labels(read_source(spark, source, LABELS))


def read_customers_with_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return all staged customers with their ``churn_status``, which is null if unlabelled."""
    return stg_customers(spark, source).join(
        stg_churn(spark, source), "customer_id", "left"
    )
