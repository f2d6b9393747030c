"""Input table readers with schema enforcement."""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.concurrency import map_concurrently
from holdfast.operators.dedup import keep_first_per_key
from holdfast.sources.files import Location
from holdfast.sources.schemas import RAW_SCHEMAS, SCHEMAS, TICKETS
from holdfast.sources.tables import Table

CATALOG_PREFIX = "catalog:"

# Deduplication keeps the account version with the highest values in these columns. Rows that did
# not arrive in a landing batch have nulls here and rank below any row that did.
VERSION_COLUMNS = ("batch_no", "record_id")


class SourceError(ValueError):
    """An input table is missing or lacks a declared column."""


class RawTables(NamedTuple):
    """The four raw tables, in the order of ``RAW_SCHEMAS``."""

    customers: DataFrame
    usage: DataFrame
    tickets: DataFrame
    labels: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(RAW_SCHEMAS, self, strict=True))


def read_source(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with exactly its declared columns and types.

    ``source`` is ``catalog:<database>``, or a directory containing either ``<name>.parquet`` or a
    table that the ingest jobs published. Stored types are cast to the declared ones, as exports
    often widen integers and store dates as timestamps. A missing column is an error: passing the
    schema to the reader would silently fill it with nulls.
    """
    try:
        df = open_table(spark, source, name)
        actual_types = dict(df.dtypes)
    except AnalysisException as error:
        raise SourceError(
            f"Source table {name} cannot be read from {source}"
        ) from error
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[name]
    }
    if missing := [column for column in expected_types if column not in actual_types]:
        raise SourceError(f"Source table {name} in {source} lacks {', '.join(missing)}")
    return df.select(
        [
            c if actual_types[c] == dtype else F.col(c).cast(dtype)
            for c, dtype in expected_types.items()
        ]
    )


def read_raw(spark: SparkSession, source: str) -> RawTables:
    """Open all four raw tables and validate their schemas without reading any rows."""
    return RawTables(
        *map_concurrently(spark, lambda n: read_source(spark, source, n), RAW_SCHEMAS)
    )


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    try:
        read_source(spark, source, name)
    except SourceError:
        return False
    return True


def is_catalog_source(source: str) -> bool:
    return str(source).startswith(CATALOG_PREFIX)


def merged_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return the table of loaded and merged accounts, labels or tickets with :data:`VERSION_COLUMNS`."""
    return Table(spark, folder, f"{name}_merged")


def latest_versions(accounts: DataFrame) -> DataFrame:
    """Return the latest raw customer or label row for each account."""
    return keep_first_per_key(
        accounts, ["id_cliente"], [F.desc_nulls_last(name) for name in VERSION_COLUMNS]
    )


def open_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from ``source`` with its stored schema.

    Merged accounts and labels are deduplicated to their latest version.
    """
    if is_catalog_source(source):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    merged = merged_table(spark, source, name)
    published = Table(spark, source, name)
    if merged.exists():
        return merged.read() if name == TICKETS else latest_versions(merged.read())
    if published.exists():
        return published.read()
    parquet_path = Location(spark, source) / f"{name}.parquet"
    if not parquet_path.exists():
        raise SourceError(f"Source table {name} is missing from {source}")
    return spark.read.parquet(str(parquet_path))
