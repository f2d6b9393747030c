"""Warehouse refresh and catalog for dashboards and other downstream consumers.

Consumers need only the warehouse path and a relation name, with no dependency on this package.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.analysis.profile import profile_columns
from holdfast.functions.dates import utc_today
from holdfast.ingest.merges import apply_deliveries
from holdfast.ingest.records import validate_and_deduplicate
from holdfast.operators.concurrency import map_concurrently
from holdfast.operators.reshape import union_by_name
from holdfast.plans.mart import MART, mart_table
from holdfast.plans.warehouse import publish_warehouse
from holdfast.sources.inputs import read_raw, read_source
from holdfast.sources.schemas import LANDING
from holdfast.sources.scratch import job_folder, scratch_copy
from holdfast.sources.tables import read_export_notes

RELATIONS = ("stg_customers", "stg_tickets", "stg_usage", "stg_churn", MART)


def describe_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the columns, sizes and as-of date of the published relations, read as plain Parquet."""
    as_of = date.fromisoformat(read_export_notes(spark, warehouse, MART)["as_of"])

    def describe_relation(name: str) -> DataFrame:
        profile_df = profile_columns(spark.read.parquet(f"{warehouse}/{name}"))
        return profile_df.select(F.lit(name).alias("relation"), "*").drop("pct_null")

    return union_by_name(
        map_concurrently(spark, describe_relation, RELATIONS)
    ).withColumn("as_of", F.lit(as_of))


def warehouse_catalog_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    start_as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish staging and the current mart with all deliveries applied, and return the catalog.

    An empty ``target`` is first bootstrapped from the raw tables alone as of ``start_as_of``, which
    provides the baseline mart for later point-in-time reads. For the build that replaces it,
    ``as_of`` defaults to the UTC date on which that build starts.
    """
    target = job_folder(spark, target)
    raw_tables = read_raw(spark, source)
    landing_df = read_source(spark, source, LANDING)
    if not mart_table(spark, target).exists():
        publish_warehouse(raw_tables, source, target, start_as_of)
    as_of = as_of or utc_today()
    with scratch_copy(validate_and_deduplicate(landing_df)) as validated_df:
        # Safe to collect: there is only one batch per night.
        batches = sorted(
            batch for (batch,) in validated_df.select("batch_no").distinct().collect()
        )
        publish_warehouse(
            apply_deliveries(raw_tables, validated_df),
            source,
            target,
            as_of,
            includes=batches,
        )
    return describe_warehouse(spark, target)
