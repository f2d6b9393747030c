"""Tests for reading inputs, publishing tables and managing scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from holdfast.operators.concurrency import run_concurrently
from holdfast.plans.warehouse import compact_table, superseded_folders
from holdfast.sources import scratch
from holdfast.sources.inputs import SourceError, read_source
from holdfast.sources.schemas import LABELS, USAGE
from holdfast.sources.tables import MissingTableError, Table, export, publish
from holdfast.sources.versions import Versions
from tests.comparing import assert_rows_equal


@pytest.fixture
def table(spark, target):
    return Table(spark, target, "things")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "k string, v bigint"
    ).coalesce(1)


def test_read_source_orders_and_casts_columns_to_schema(spark, target):
    spark.sql(
        """SELECT 7L AS minutos_na_feature, 'x' AS extra, 'a' AS id_log, 'cli_1' AS id_cliente,
           TIMESTAMP_NTZ '2024-01-02 23:00' AS data_log, 'f' AS feature_usada"""
    ).write.parquet(f"{target}/{USAGE}.parquet")
    usage_df = read_source(spark, target, USAGE)
    assert [dtype for _, dtype in usage_df.dtypes] == [
        "string",
        "string",
        "date",
        "string",
        "int",
    ]
    assert_rows_equal(usage_df, [("a", "cli_1", date(2024, 1, 2), "f", 7)])


def test_source_error_names_missing_table_or_column(spark, target):
    with pytest.raises(SourceError, match=LABELS):
        read_source(spark, target, LABELS)
    spark.sql("SELECT 'cli_1' AS id_cliente").write.parquet(
        f"{target}/{LABELS}.parquet"
    )
    with pytest.raises(SourceError, match="lacks churn_status"):
        read_source(spark, target, LABELS)


def test_read_source_supports_catalog_and_published_tables(spark, target):
    labels_df = spark.sql("SELECT 'cli_1' AS id_cliente, 1 AS churn_status")
    labels_df.write.saveAsTable(LABELS)
    publish(labels_df, target, LABELS)
    for source in ("catalog:default", target):
        assert_rows_equal(read_source(spark, source, LABELS), [("cli_1", 1)])
    with pytest.raises(SourceError, match=USAGE):
        read_source(spark, "catalog:default", USAGE)


def test_unpublished_table_raises_or_reads_as_empty_with_schema(table):
    with pytest.raises(MissingTableError, match="things"):
        table.read()
    df = table.read_or_empty("k string, v bigint")
    assert df.dtypes == [("k", "string"), ("v", "bigint")] and df.isEmpty()


def test_overwriting_table_from_itself_preserves_reader_snapshot(table, frame):
    table.replace(frame(("a", 1)), note="first")
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", snapshot_df.v + 1))
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(table.read(), [("a", 2)])
    assert table.notes == {} and len(table.unused_folders()) == 1


def test_failed_write_leaves_data_and_metadata_unchanged(table, frame):
    table.replace(frame(("a", 1)), batch=1)
    failing_df = frame(("b", 2)).withColumn(
        "v", F.raise_error("broken row").cast("bigint")
    )
    with pytest.raises(Exception, match="broken row"):
        table.append(failing_df, batch=2)
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.notes == {"batch": 1}


def test_append_rejects_schema_mismatch(table, frame):
    table.replace(frame(("a", 1)))
    df = frame(("b", 2))
    for mismatched_df in (
        df.drop("v"),
        df.withColumn("v", df.k),
        df.withColumn("w", df.v),
    ):
        with pytest.raises(ValueError, match="things holds"):
            table.append(mismatched_df)


def test_merge_rewrites_table_as_single_parquet_directory(spark, table, frame):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("v").alias("v"))

    table.merge(frame(("a", 1), (None, 2), (None, 3)), sum_by_key, first=1)
    table.append(frame(("b", 1)))
    table.merge(frame(("a", 4), (None, 1)), sum_by_key, second=2)
    (data_dir,) = table.folders()
    assert_rows_equal(spark.read.parquet(data_dir), [("a", 5), ("b", 1), (None, 6)])
    assert table.notes == {"first": 1, "second": 2}


def test_appended_files_are_not_rewritten_until_compaction(spark, target, table, frame):
    table.append(frame(("a", 1)), note="kept")
    initial_dirs = table.folders()
    for _ in range(3):
        table.append(frame(("b", 2)))
    appended_dirs = table.folders()
    assert appended_dirs[:1] == initial_dirs and len(appended_dirs) == 4
    assert_rows_equal(compact_table(spark, target, table.name), [(4,)])
    assert_rows_equal(table.read(), [("a", 1)] + [("b", 2)] * 3)
    assert len(table.folders()) == 1 and table.notes == {"note": "kept"}
    assert_rows_equal(
        superseded_folders(spark, target), [[data_dir] for data_dir in appended_dirs]
    )


def test_export_is_all_or_nothing_and_retains_previous_version(spark, target, frame):
    for value in (1, 2):
        export(frame(("a", value)), target, "things")
    with pytest.raises(Exception, match="broken row"):
        export(
            frame(("b", 3)).withColumn("v", F.raise_error("broken row") + 1),
            target,
            "things",
        )
    assert_rows_equal(spark.read.parquet(f"{target}/things"), [("a", 2)])
    superseded_dirs = [
        row.folder for row in superseded_folders(spark, target).collect()
    ]
    assert_rows_equal(
        spark.read.parquet(*superseded_dirs, recursiveFileLookup=True), [("a", 1)]
    )


def test_partitions_are_overwritten_and_read_independently(table, frame):
    table.replace_partitions(frame(("a", 1), ("b", 2), ("c", 3)), "v", [1, 2, 3])
    table.replace_partitions(frame(("d", 1)), "v", [1, 2])
    assert_rows_equal(table.read(), [("d", 1), ("c", 3)])
    assert_rows_equal(table.read_partitions([2, 3]), [("c", 3)])
    assert len(table.read_partitions([3]).inputFiles()) == 1


def test_version_log_finds_latest_version_and_rejects_duplicate_commit(spark, target):
    version_log = Versions(spark, target, "things")
    for version in range(12):
        previous = version_log.current()
        assert previous["number"] == version
        version_log.advance(previous)
    with pytest.raises(FileExistsError):
        version_log.advance(previous)


def _get_storage_path(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_uses_checkpoint_dir_and_cleanup_is_scoped_to_context(spark, frame):
    outer_path = _get_storage_path(scratch.materialize(frame(("a", 1))))
    with scratch.tidy_scratch(spark):
        inner_path = _get_storage_path(scratch.materialize(frame(("a", 1))))
        with scratch.scratch_copy(frame(("a", 1))) as df:
            copy_path = _get_storage_path(df)
        assert inner_path.exists() and not copy_path.exists()
    assert outer_path.exists() and not inner_path.exists()
    assert outer_path.is_relative_to(urlparse(scratch.checkpoint_folder(spark)).path)


def test_scratch_cleanup_covers_child_threads_but_not_unrelated_threads(spark, frame):
    def write_scratch() -> Path:
        return _get_storage_path(scratch.materialize(frame(("a", 1))))

    with scratch.tidy_scratch(spark), ThreadPoolExecutor(1) as unrelated_pool:
        (child_path,), unrelated_path = (
            run_concurrently(spark, write_scratch),
            unrelated_pool.submit(write_scratch).result(),
        )
    assert unrelated_path.exists() and not child_path.exists()


def test_cluster_scratch_uses_configured_checkpoint_dir_or_falls_back_to_target():
    state = {}
    fake_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: state.get("folder"),
        setCheckpointDir=lambda parent: state.update(folder=f"{parent}/app"),
        getLocalProperty=state.get,
        setLocalProperty=state.__setitem__,
    )
    fake_spark = SimpleNamespace(sparkContext=fake_context, conf={})
    for target in ("hdfs:///first", "hdfs:///second"):
        scratch.job_folder(fake_spark, target)
        assert scratch.scratch_folder(fake_spark).startswith(f"{target}/_scratch/app/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.job_folder(fake_spark, None)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    scratch.job_folder(fake_spark, "hdfs:///first")
    assert scratch.scratch_folder(fake_spark).startswith("hdfs:///shared/app/")
