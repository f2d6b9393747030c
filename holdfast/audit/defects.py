"""Counts of known defects and key constraint violations in the raw tables.

Rows are pre-aggregated by customer id before joining, so a placeholder id or a very large account
contributes a single row and cannot skew the join.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.money import CURRENCY_PREFIX, parse_amount
from holdfast.functions.numbers import percent, total
from holdfast.operators.reshape import explode_records, union_by_name
from holdfast.plans import staging
from holdfast.sources.inputs import read_raw, read_source
from holdfast.sources.schemas import CUSTOMERS, LABELS, TICKETS, USAGE, id_column

# The values defined by the source systems; anything else was entered manually or corrupted.
VALID_PLANS = ("Basic", "Pro", "Enterprise")
VALID_TICKET_TYPES = ("Dúvida", "Bug Crítico", "Bug Baixo", "Solicitação Feature")
VALID_PRIORITIES = ("Alta", "Média", "Baixa")


def _evaluate_checks(
    df: DataFrame, table: str, n_total: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Evaluate all the aggregates in ``checks`` in one pass and return one row per check."""
    counts = df.agg(
        n_total.alias("n_total"), *(c.alias(name) for name, c in checks.items())
    )
    records = (
        {"table_name": table, "check_name": name, "n_bad": F.col(name)}
        for name in checks
    )
    return counts.select(explode_records(records), "n_total")


def _aggregate_by_customer_id(
    df: DataFrame, customers: DataFrame, *measures: Column
) -> DataFrame:
    """Compute ``n_rows`` and ``measures`` per id, flagging ids in ``customers`` as ``known``."""
    counts = df.groupBy("id_cliente").agg(F.count("*").alias("n_rows"), *measures)
    known_ids = (
        customers.select("id_cliente").distinct().withColumn("known", F.lit(True))
    )
    return counts.join(known_ids, "id_cliente", "left").fillna({"known": False})


def _count_rows_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("n_rows")))


def _count_duplicate_rows(table: str) -> Column:
    return F.count("*") - F.count_distinct(id_column(table))


def quality_report(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count raw rows with each known defect, comparing strings exactly and including duplicates."""
    customers = read_source(spark, source, CUSTOMERS)
    plan = F.col("plano")
    mrr = F.col("mrr_raw")
    ticket_type = F.col("tipo_chamado")
    customer_checks = {
        "null_plan": F.count_if(plan.isNull()),
        "plan_spelling": F.count_if(~plan.isin(*VALID_PLANS)),
        "currency_mrr": F.count_if(mrr.startswith(CURRENCY_PREFIX)),
        "invalid_mrr": F.count_if(~staging.is_valid_customer()),
        "unparsed_mrr": F.count_if(
            staging.is_valid_customer() & parse_amount(mrr).isNull()
        ),
    }
    ticket_checks = {
        "null_priority": F.count_if(F.col("prioridade").isNull()),
        "type_spelling": F.count_if(
            ticket_type.isNull() | ~ticket_type.isin(*VALID_TICKET_TYPES)
        ),
        "duplicate_tickets": _count_duplicate_rows(TICKETS),
        "future_tickets": F.count_if(F.col("data_abertura") > as_of),
    }
    usage_checks = {
        "bad_id_pattern": _count_rows_where(~staging.is_valid_log()),
        "orphan_logs": _count_rows_where(~F.col("known")),
        "future_logs": total("n_future"),
    }
    n_future = F.count_if(F.col("data_log") > as_of).alias("n_future")
    usage = _aggregate_by_customer_id(
        read_source(spark, source, USAGE), customers, n_future
    )
    results = [
        _evaluate_checks(customers, CUSTOMERS, F.count("*"), customer_checks),
        _evaluate_checks(
            read_source(spark, source, TICKETS), TICKETS, F.count("*"), ticket_checks
        ),
        _evaluate_checks(usage, USAGE, total("n_rows"), usage_checks),
    ]
    return union_by_name(results).withColumn("pct_bad", percent("n_bad", "n_total"))


def weekly_usage_defects(
    logs: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Count raw logs and defects by week, starting Monday. Counts are additive across batches."""
    log_date = F.col("data_log")
    minutes = F.col("minutos_na_feature")
    daily_counts = logs.groupBy("id_cliente", log_date).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("feature_usada").isNull()).alias("n_null_feature"),
        F.count_if(minutes.isNull() | (minutes <= 0)).alias("n_bad_minutes"),
    )
    contracts = customers.select(
        "id_cliente", "data_contrato", F.lit(True).alias("known")
    )
    return (
        daily_counts.join(contracts, "id_cliente", "left")
        .groupBy(F.trunc(log_date, "week").alias("week_start"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _count_rows_where(~staging.is_valid_log()).alias("n_bad_id"),
            _count_rows_where(F.col("known").isNull()).alias("n_orphan"),
            F.sum("n_null_feature").alias("n_null_feature"),
            F.sum("n_bad_minutes").alias("n_bad_minutes"),
            _count_rows_where(log_date < F.col("data_contrato")).alias(
                "n_before_contract"
            ),
            _count_rows_where(log_date > as_of).alias("n_future"),
        )
    )


def key_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    """Check the unique keys, referential integrity and labels that the mart and model rely on."""
    raw = read_raw(spark, source)
    tables = raw.by_name()
    n_rows = F.count("*")
    status = F.col("churn_status")
    is_null_id = F.col("id_cliente").isNull()
    orphan_check = {
        "unknown_customer": _count_rows_where(~is_null_id & ~F.col("known"))
    }
    null_check = {"null_customer": _count_rows_where(is_null_id)}
    id_checks = {
        USAGE: null_check | orphan_check,
        TICKETS: null_check | orphan_check,
        LABELS: orphan_check,
    }
    unlabelled = raw.customers.join(
        raw.labels.where(status.isNotNull()), "id_cliente", "left_anti"
    )

    results = [
        _evaluate_checks(
            df, name, n_rows, {"duplicate_key": _count_duplicate_rows(name)}
        )
        for name, df in tables.items()
    ]
    results += [
        _evaluate_checks(
            _aggregate_by_customer_id(tables[name], raw.customers), name, n_rows, checks
        )
        for name, checks in id_checks.items()
    ]
    results += [
        _evaluate_checks(unlabelled, CUSTOMERS, n_rows, {"missing_label": n_rows}),
        _evaluate_checks(
            raw.labels,
            LABELS,
            n_rows,
            {"label_not_binary": F.count_if(~status.isin(0, 1))},
        ),
    ]
    return union_by_name(results).select(
        "table_name",
        F.col("check_name").alias("test_name"),
        F.col("n_bad").alias("n_failed"),
        (F.col("n_bad") == 0).alias("passed"),
    )


def category_spellings(spark: SparkSession, source: str) -> DataFrame:
    """List every raw spelling of plan, ticket type and priority with its staged value."""
    customers = read_source(spark, source, CUSTOMERS)
    tickets = read_source(spark, source, TICKETS)
    unpivoted = union_by_name(
        [
            customers.unpivot([], ["plano"], "column_name", "raw_value"),
            tickets.unpivot(
                [], ["tipo_chamado", "prioridade"], "column_name", "raw_value"
            ),
        ]
    )
    counts = unpivoted.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("n_rows")
    )
    column_totals = unpivoted.groupBy("column_name").agg(F.count("*").alias("n_total"))

    column = F.col("column_name")
    raw = F.col("raw_value")
    staged = F.col("staged_value")
    staged_value = (
        F.when(column == "plano", staging.staged_plan(raw))
        .when(column == "tipo_chamado", staging.staged_ticket_type(raw))
        .otherwise(staging.fill_missing_priority(raw))
    )
    is_unmapped = (
        F.when(column == "plano", staged == staging.UNDEFINED_PLAN)
        .when(column == "tipo_chamado", staged == staging.OTHER_TICKET_TYPE)
        .otherwise(~staged.isin(*VALID_PRIORITIES))
    )
    pct = percent("n_rows", "n_total").alias("pct")
    return (
        counts.join(F.broadcast(column_totals), "column_name")
        .withColumn("staged_value", staged_value)
        .select(column, raw, staged, "n_rows", pct, is_unmapped.alias("unmapped"))
    )
