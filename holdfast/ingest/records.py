"""Validation of landing records against the declared schemas of the raw tables."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from holdfast.functions.payloads import (
    has_value,
    is_object,
    typed_value,
    with_parsed_json,
)
from holdfast.operators.reshape import explode_records
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import LANDING, RAW_SCHEMAS, id_column
from holdfast.sources.scratch import job_folder, materialize
from holdfast.sources.tables import publish

OK = "ok"
QUARANTINE = "quarantine"
DESTINATIONS = (*RAW_SCHEMAS, QUARANTINE)

_ENVELOPE = ("record_id", "batch_no", "received_at", "target_table")


def validate_records(
    landing_df: DataFrame, tables: Collection[str] = tuple(RAW_SCHEMAS)
) -> DataFrame:
    """Add a ``status`` and the typed columns of the raw ``tables``; null out valid rows' payloads.

    The status is the first match among ``unknown_table``, ``bad_json`` (not exactly one JSON
    object), ``missing_id``, ``bad_value`` (a declared field has an invalid type or format) and
    ``ok``. Undeclared fields are ignored. Columns not in the record's target table are null.
    """
    target_table = F.col("target_table")
    payload = F.col("payload")
    parsed = F.col("_parsed")

    def parse_field(field: StructField) -> Column:
        in_schema = target_table.isin(
            [table for table in tables if field in RAW_SCHEMAS[table]]
        )
        return F.when(in_schema, typed_value(parsed, field.name, field.dataType))

    def validate_fields(table: str) -> Column:
        type_errors = (
            F.isnull(name) & has_value(parsed, name)
            for name in RAW_SCHEMAS[table].names
        )
        missing_id = ~has_value(parsed, id_column(table))
        return (
            F.when(missing_id, "missing_id")
            .when(reduce(or_, type_errors), "bad_value")
            .otherwise(OK)
        )

    status = F.when(
        target_table.isNull() | ~target_table.isin(*tables), "unknown_table"
    )
    status = status.when(~is_object(parsed, payload), "bad_json")
    for table in tables:
        status = status.when(target_table == table, validate_fields(table))
    fields = {field.name: field for table in tables for field in RAW_SCHEMAS[table]}
    # Each step uses a single-row generator, which Spark evaluates once in its own codegen method.
    # Plain projections would share one method that is too large for the JVM to compile.
    return (
        with_parsed_json(landing_df, payload, "_parsed")
        .select(
            "*",
            explode_records(
                [{name: parse_field(field) for name, field in fields.items()}]
            ),
        )
        .select("*", explode_records([{"status": status}]))
        .withColumn("payload", F.when(F.col("status") != OK, payload))
        .drop("_parsed")
    )


def validate_and_deduplicate(
    landing_df: DataFrame, tables: Collection[str] = tuple(RAW_SCHEMAS)
) -> DataFrame:
    """Validate and deduplicate records, adding each record's occurrence count as ``copies``.

    Deduplication runs after validation so that only rejected payloads are shuffled.
    """
    validated_df = validate_records(landing_df, tables)
    return validated_df.groupBy(validated_df.columns).agg(F.count("*").alias("copies"))


def get_accepted_rows(checked: DataFrame, table: str, *extra_cols: str) -> DataFrame:
    """Return the valid records for ``table``, projected to its schema plus any ``extra_cols``."""
    is_accepted = (F.col("target_table") == table) & (F.col("status") == OK)
    return checked.where(is_accepted).select(*RAW_SCHEMAS[table].names, *extra_cols)


def get_rejected_records(checked: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their payload and status."""
    return checked.where(F.col("status") != OK).select(*_ENVELOPE, "payload", "status")


def rows_for(checked: DataFrame, destination: str) -> DataFrame:
    """Return the rows routed to ``destination``, either a raw table or the quarantine table."""
    if destination == QUARANTINE:
        return get_rejected_records(checked)
    return get_accepted_rows(checked, destination)


def get_delivered_rows(
    landing_df: DataFrame, table: str, *extra_cols: str
) -> DataFrame:
    """Return the valid, deduplicated records for one raw table, parsing only its payloads."""
    validated_df = validate_and_deduplicate(
        landing_df.where(F.col("target_table") == table), [table]
    )
    return get_accepted_rows(validated_df, table, *extra_cols)


def landing_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign a validation status to every landing record and quarantine the invalid ones."""
    target = job_folder(spark, target)
    validated_df = validate_and_deduplicate(read_source(spark, source, LANDING))
    results_df = materialize(
        validated_df.select(*_ENVELOPE, "payload", "status", "copies")
    )
    publish(get_rejected_records(results_df), target, QUARANTINE)
    return results_df.select(
        "record_id", "batch_no", "target_table", "status", "copies"
    )
