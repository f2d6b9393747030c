"""Warehouse build: publish the four staging relations and the mart in dependency order."""

from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.operators.concurrency import map_concurrently
from holdfast.operators.reshape import union_by_name
from holdfast.plans import staging
from holdfast.plans.mart import MART, logs_to_summaries, build_mart, publish_mart
from holdfast.sources.files import Location
from holdfast.sources.inputs import RawTables, read_raw
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import EXPORTS_DIR, Table, export


def publish_warehouse(
    raw: RawTables,
    source: str,
    target: str,
    as_of: date,
    views: Collection[str] = (),
    includes: Collection[int] = (),
) -> dict[str, DataFrame]:
    """Publish the staging relations concurrently, then build and publish the mart from them.

    Each relation is exported to a Parquet folder of the same name, or registered as a temp view if
    listed in ``views``. A view avoids a large copy for ``stg_usage``, which only filters and renames.
    ``includes`` lists the batches in ``raw``, so point-in-time reads can avoid leaking later data.
    """
    staged = {
        "stg_customers": staging.clean_customers(raw.customers),
        "stg_tickets": staging.clean_tickets(raw.tickets),
        "stg_usage": staging.clean_usage(raw.usage),
        "stg_churn": staging.clean_labels(raw.labels),
    }
    if unknown_views := set(views) - set(staged):
        raise ValueError(f"Not a staging relation: {', '.join(sorted(unknown_views))}")

    def publish_relation(name: str) -> DataFrame:
        if name not in views:
            return export(staged[name], target, name)
        staged[name].createOrReplaceTempView(name)
        return staged[name]

    published = map_concurrently(raw.customers.sparkSession, publish_relation, staged)
    customers, tickets, usage, labels = published
    mart = build_mart(customers, tickets, logs_to_summaries(usage), labels, as_of)
    relations = dict(zip(staged, published, strict=True))
    return relations | {
        MART: publish_mart(mart, target, as_of, source, includes=[*includes])
    }


def _list_tables(spark: SparkSession, folder: str) -> list[Table]:
    names = filter(str.isidentifier, Location(spark, folder).children())
    return [Table(spark, folder, name) for name in names]


def _is_export(entry: Table) -> bool:
    return any(name.startswith("part-") for name in entry.location.children())


def register_views(spark: SparkSession, warehouse: str) -> None:
    """Register every published or exported table in ``warehouse`` as a temp view."""
    for entry in _list_tables(spark, warehouse):
        if "schema" in entry.current():
            entry.read().createOrReplaceTempView(entry.name)
        elif _is_export(entry):
            spark.read.parquet(str(entry.location)).createOrReplaceTempView(entry.name)


def add_to_catalog(spark: SparkSession, warehouse: str, database: str) -> DataFrame:
    """Register the mart and staging relations as external tables in ``database``.

    The tables point to the published folders, so later builds do not need to be registered again.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for entry in filter(_is_export, _list_tables(spark, warehouse)):
        if not spark.catalog.tableExists(qualified_name := f"{database}.{entry.name}"):
            spark.catalog.createTable(qualified_name, str(entry.location), "parquet")
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database})
    return tables.where("NOT isTemporary").select("namespace", "tableName")


def superseded_folders(spark: SparkSession, warehouse: str) -> DataFrame:
    """List folders not referenced by any current table or model, for a retention job to delete.

    This includes earlier mart and model versions; retain any still needed for point-in-time reads.
    """

    def find_unused_folders(folder: str) -> Iterator[str]:
        for entry in _list_tables(spark, folder):
            if entry.name == EXPORTS_DIR:
                yield from (
                    str(entry.location / name) for name in entry.location.children()
                )
            elif entry.exists():
                yield from entry.unused_folders()
            elif not (entry.name.startswith("_") or entry.location.is_file()):
                yield from find_unused_folders(str(entry.location))

    return spark.createDataFrame(
        [[path] for path in find_unused_folders(warehouse)], "folder string"
    )


def compact_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Compact the small files left by repeated appends and return the table's row count."""
    table = Table(spark, warehouse, name)
    if any("/" in folder for folder in table.current()["folders"]):
        raise ValueError(
            f"{name} is partitioned, and each partition is already written whole"
        )
    return table.replace(table.read(), **table.notes).agg(F.count("*").alias("n_rows"))


def query_warehouse(spark: SparkSession, warehouse: str, sql: str) -> DataFrame:
    """Run Spark SQL over the published tables, such as the staging relations and the mart."""
    register_views(spark, warehouse)
    return spark.sql(sql)


def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    views: Collection[str] = (),
) -> DataFrame:
    """Publish staging and the mart from the raw tables, and report each relation's size.

    All sources are validated before any output is overwritten.
    """
    raw = read_raw(spark, source)
    relations = publish_warehouse(raw, source, job_folder(spark, target), as_of, views)
    return union_by_name(
        df.agg(
            F.lit(name).alias("relation"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
        for name, df in relations.items()
    )
