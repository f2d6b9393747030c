"""SCD Type 2 history of customer accounts, with validity ranges expressed as batch numbers.

An unchanged record creates no new version, but may do so once a late-arriving record from an
earlier batch precedes it. The source records are therefore retained and used to rebuild the history.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.ingest.backlog import Sink, IngestState, take_in
from holdfast.ingest.merges import to_unversioned_rows
from holdfast.ingest.records import get_accepted_rows
from holdfast.operators.dedup import keep_first_per_key
from holdfast.plans.staging import clean_customers
from holdfast.sources.inputs import VERSION_COLUMNS, read_source
from holdfast.sources.schemas import CUSTOMERS, LANDING, SCHEMAS
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import Table

HISTORY = "customer_history"
HISTORY_RECORDS = "customer_history_records"

_ACCOUNT, *_DETAILS = SCHEMAS[CUSTOMERS].names


def _get_latest_per_batch(records_df: DataFrame) -> DataFrame:
    return keep_first_per_key(records_df, [_ACCOUNT, "batch_no"], [F.desc("record_id")])


def build_history(records_df: DataFrame) -> DataFrame:
    """Build numbered versions from raw customer rows with a ``batch_no`` and a ``record_id``.

    Rows with a null batch sort first. Changes are detected by exact, null-safe comparison. The
    windows process one row per account and batch, regardless of how many records an account has.
    """
    account_window = Window.partitionBy(_ACCOUNT).orderBy(F.asc_nulls_first("batch_no"))
    attributes = F.struct(*_DETAILS)
    next_batch = F.lead("batch_no").over(account_window)
    return (
        _get_latest_per_batch(records_df)
        .withColumn(
            "unchanged", F.lag(attributes).over(account_window).eqNullSafe(attributes)
        )
        .where(~F.col("unchanged"))
        .select(
            _ACCOUNT,
            F.row_number().over(account_window).alias("version"),
            *_DETAILS,
            F.col("batch_no").alias("from_batch"),
            next_batch.alias("to_batch"),
            next_batch.isNull().alias("is_current"),
        )
    )


def get_versions_as_of_batch(history_df: DataFrame, batch: int) -> DataFrame:
    """Return each account's version as of ``batch``, excluding accounts that first appear later."""
    from_batch = F.col("from_batch")
    to_batch = F.col("to_batch")
    started_df = history_df.where(from_batch.isNull() | (from_batch <= batch))
    return started_df.where(to_batch.isNull() | (to_batch > batch))


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the version history of each account, with the batch range each version covers.

    The history under ``target`` is seeded with the accounts in ``source``. Later runs need only the
    landing records, which may arrive out of order or more than once.
    """
    target = job_folder(spark, target)
    landing_df = read_source(spark, source, LANDING)
    records_table = Table(spark, target, HISTORY_RECORDS)
    history_table = Table(spark, target, HISTORY)
    if not records_table.exists():
        records_table.replace(
            to_unversioned_rows(read_source(spark, source, CUSTOMERS)), batches={}
        )

    def append_records(validated_df: DataFrame, state: IngestState) -> None:
        accepted_df = get_accepted_rows(validated_df, CUSTOMERS, *VERSION_COLUMNS)
        records_table.append(_get_latest_per_batch(accepted_df), batches=state)

    customers_df = landing_df.where(F.col("target_table") == CUSTOMERS)
    take_in(
        customers_df, [Sink(records_table.notes["batches"], append_records)], target
    )
    records_version = records_table.current()
    if history_table.notes.get("records") != records_version["number"]:
        history_table.replace(
            build_history(records_table.read(records_version)),
            records=records_version["number"],
        )
    return history_table.read()


def customers_after_batch(spark: SparkSession, warehouse: str, batch: int) -> DataFrame:
    """Return the staged customers with their plan and revenue as of ``batch``, inclusive."""
    return clean_customers(
        get_versions_as_of_batch(Table(spark, warehouse, HISTORY).read(), batch)
    )
