"""Tests for the nightly pipeline and for reading the published warehouse with external tools."""

import json
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from holdfast import DEFAULT_AS_OF
from holdfast.flow import deliveries_to_mart_run, nightly_run
from holdfast.functions.dates import utc_today
from holdfast.ingest.loading import raw_batch_load
from holdfast.ingest.records import DESTINATIONS
from holdfast.plans.catalog import (
    RELATIONS,
    describe_warehouse,
    warehouse_catalog_publish,
)
from holdfast.plans.mart import MART, MART_VERSIONS, get_mart_as_of, mart_table
from holdfast.plans.refresh import DEFAULT_REFRESH_DATE
from holdfast.sources.files import Location
from holdfast.sources.inputs import SourceError
from holdfast.sources.schemas import LANDING, USAGE
from holdfast.sources.tables import EXPORT_NOTES_FILE, Table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.inputs import add_file, make_edge_case_rows


def read_with_duckdb(warehouse: str, name: str) -> list[tuple]:
    return duckdb.connect().read_parquet(f"{warehouse}/{name}/*.parquet").fetchall()


def test_incremental_deliveries_with_retries_match_single_run(
    spark, awkward, target, tmp_path, stop_before_publishing
):
    deliveries_to_mart_run(
        spark, awkward, single_run_target := str(tmp_path / "at_once")
    )
    records = make_edge_case_rows()[LANDING]
    for part, failing_table in enumerate([USAGE, MART_VERSIONS]):
        add_file(source_dir := str(tmp_path / f"part{part}"), LANDING, records[part::2])
        with stop_before_publishing(failing_table):
            deliveries_to_mart_run(spark, source_dir, target)
        mart_df = deliveries_to_mart_run(spark, source_dir, target)
    assert_matches_sql(mart_df, awkward, "deliveries_to_mart_run", DEFAULT_REFRESH_DATE)
    for name in RELATIONS:
        assert_rows_equal(
            read_with_duckdb(target, name), read_with_duckdb(single_run_target, name)
        )
    for name in DESTINATIONS:
        assert_rows_equal(
            Table(spark, target, name).read(),
            Table(spark, single_run_target, name).read().collect(),
        )


def test_nightly_run_resumes_load_and_uses_current_date(spark, awkward, target):
    raw_batch_load(spark, awkward, target, through_batch=2, load_id="first")
    loaded_dirs = Table(spark, target, USAGE).folders()
    start_date = utc_today()
    mart_df = nightly_run(spark, awkward, target)
    as_of = date.fromisoformat(
        json.loads(Path(target, MART, EXPORT_NOTES_FILE).read_text())["as_of"]
    )
    assert start_date <= as_of <= utc_today()
    assert Table(spark, target, USAGE).folders()[:1] == loaded_dirs
    assert_matches_sql(mart_df, awkward, "deliveries_to_mart_run", as_of)


def test_nightly_run_rejects_partial_reload(
    spark, awkward, target, stop_before_publishing
):
    raw_batch_load(spark, awkward, target, load_id="first")
    with stop_before_publishing(USAGE):
        raw_batch_load(spark, awkward, target, load_id="second")
    with pytest.raises(SourceError, match="first.*second"):
        nightly_run(spark, awkward, target)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_catalog_matches_tables_read_with_pyarrow(request, spark, tables, target):
    source = request.getfixturevalue(tables)
    start_date = utc_today()
    catalog_rows = warehouse_catalog_publish(spark, source, target).collect()
    as_of = catalog_rows[0].as_of
    assert len(catalog_rows) == 37 and start_date <= as_of <= utc_today()
    assert mart_table(spark, target).current()["number"] == 2

    spark_types = {"int32": "int", "int64": "bigint", "date32[day]": "date"}
    expected = []
    for name in RELATIONS:
        table = pq.read_table(f"{target}/{name}")
        for position, field in enumerate(table.schema, start=1):
            dtype = spark_types.get(str(field.type), str(field.type))
            n_null = table[field.name].null_count
            expected.append(
                (name, field.name, position, dtype, len(table), n_null, as_of)
            )
    assert_rows_equal(catalog_rows, expected)
    mart_df = spark.read.parquet(f"{target}/{MART}")
    assert_matches_sql(mart_df, source, "kpi_incremental_refresh", as_of)


def test_rebuild_failing_at_directory_swap_leaves_published_tables_intact(
    spark, awkward, target, monkeypatch
):
    catalog_before = warehouse_catalog_publish(
        spark, awkward, target, DEFAULT_AS_OF
    ).collect()
    original_move = Location.move_to

    def fail_on_draft_move(self, other):
        if self.path.endswith("/draft"):
            raise RuntimeError("stopped by the test")
        original_move(self, other)

    monkeypatch.setattr(Location, "move_to", fail_on_draft_move)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        warehouse_catalog_publish(spark, awkward, target)
    assert_rows_equal(describe_warehouse(spark, target), catalog_before)
    initial_mart = get_mart_as_of(
        spark, awkward, target, DEFAULT_AS_OF, hindsight=False
    )
    assert_matches_sql(initial_mart.rows, awkward, "fct_customer_kpis")
