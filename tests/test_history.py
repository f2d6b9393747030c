"""Tests for the SCD Type 2 customer history, using synthetic landing records."""

import pytest

from holdfast.ingest.history import HISTORY, customer_history, customers_after_batch
from holdfast.ingest.merges import customer_upsert
from holdfast.sources.schemas import CUSTOMERS, LANDING, SCHEMAS
from holdfast.sources.tables import Table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.inputs import (
    add_file,
    make_edge_case_rows,
    make_landing_record,
    write_tables,
)


def make_plan_record(
    record_id: int, batch: int, plan: str | None, customer_id: str = "cli_1"
) -> tuple:
    fields = {"id_cliente": customer_id, "plano": plan, "mrr_raw": "50"}
    return make_landing_record(record_id, batch, CUSTOMERS, fields)


def select_version_columns(history_df):
    return history_df.select(
        "id_cliente", "version", "plano", "from_batch", "to_batch", "is_current"
    )


@pytest.fixture
def delivered(tmp_path) -> str:
    records = [
        make_plan_record(1, 1, "Enterprise"),
        make_plan_record(2, 1, "Basic"),
        make_plan_record(3, 2, "Pro"),
        make_plan_record(4, 4, "Pro"),
        make_plan_record(5, 5, "Basic"),
        make_plan_record(6, 3, None, "cli_2"),
        make_plan_record(7, 4, None, "cli_2"),
    ]
    tables = {
        CUSTOMERS: [("cli_1", None, "Basic", "50", None)],
        LANDING: records + records[:3],
    }
    return write_tables(tmp_path / "in", tables)


def test_latest_record_per_batch_creates_version_only_if_changed(
    spark, delivered, target
):
    expected = [
        ("cli_1", 1, "Basic", None, 2, False),
        ("cli_1", 2, "Pro", 2, 5, False),
        ("cli_1", 3, "Basic", 5, None, True),
        ("cli_2", 1, None, 3, None, True),
    ]
    assert_rows_equal(
        select_version_columns(customer_history(spark, delivered, target)), expected
    )
    for batch, plans in {0: ["basic"], 2: ["pro"], 5: ["basic", "undefined"]}.items():
        snapshot_df = customers_after_batch(spark, target, batch).select("plan", "mrr")
        assert_rows_equal(snapshot_df, [(plan, 50.0) for plan in plans])


def test_replay_is_noop_and_late_records_correct_history(spark, delivered, target):
    customer_history(spark, delivered, target)
    customer_history(spark, delivered, target)
    assert Table(spark, target, HISTORY).current()["number"] == 1
    add_file(
        delivered,
        LANDING,
        [make_plan_record(0, 3, "pro"), make_plan_record(8, 5, "Pro")],
    )
    expected = [
        ("cli_1", 1, "Basic", None, 2, False),
        ("cli_1", 2, "Pro", 2, 3, False),
        ("cli_1", 3, "pro", 3, 4, False),
        ("cli_1", 4, "Pro", 4, None, True),
        ("cli_2", 1, None, 3, None, True),
    ]
    assert_rows_equal(
        select_version_columns(customer_history(spark, delivered, target)), expected
    )


def test_history_handles_out_of_order_records_and_interrupted_run(
    spark, awkward, target, tmp_path, stop_before_publishing
):
    rows = make_edge_case_rows()
    first_source = write_tables(
        tmp_path / "first", rows | {LANDING: rows[LANDING][::2]}
    )
    add_file(second_source := str(tmp_path / "second"), LANDING, rows[LANDING][1::2])
    initial_history = customer_history(spark, first_source, target).collect()
    with stop_before_publishing(HISTORY):
        customer_history(spark, second_source, target)
    assert_rows_equal(Table(spark, target, HISTORY).read(), initial_history)

    history_df = customer_history(spark, second_source, target)
    assert_matches_sql(history_df, awkward, "customer_history")
    current_df = history_df.where("is_current").select(SCHEMAS[CUSTOMERS].names)
    assert_rows_equal(
        current_df, customer_upsert(spark, awkward).drop("change").collect()
    )
