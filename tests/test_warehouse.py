"""Tests for the mart against hand-computed values, and its publish, backfill and refresh jobs."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast import DEFAULT_AS_OF
from holdfast.audit.lost_rows import duplicate_tickets, orphan_usage, staging_rejects
from holdfast.operators import skew
from holdfast.plans import mart, refresh, staging
from holdfast.plans.warehouse import add_to_catalog, query_warehouse, warehouse_build
from holdfast.sources.inputs import SourceError, read_raw, read_source
from holdfast.sources.schemas import CUSTOMERS, LABELS, LANDING, TICKETS, USAGE
from holdfast.sources.tables import MissingTableError, Table
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.inputs import add_file, make_edge_case_rows, write_tables

JUNE = date(2023, 6, 1)
SAMPLE_TABLES = {
    CUSTOMERS: [
        ("cli_0", "N0", "Basic", "100.5", date(2023, 12, 2)),
        ("cli_1", "N1", " basic", "R$ 123,45", JUNE),
        ("cli_2", "N2", "Proo", "R$ 1.234,50", JUNE),
        ("cli_3", "N3", None, "300.0", JUNE),
        ("cli_4", "N4", "Pro", "Inválido", JUNE),
        ("cli_5", "N5", "Pro", None, JUNE),
        ("cli_6", "N6", "Básico", "50.0", None),
    ],
    TICKETS: [
        ("tic_1", "cli_0", date(2024, 1, 1), "Bug Crítico", "Alta"),
        ("tic_1", "cli_0", date(2024, 1, 1), "Bug Crítico", "Alta"),
        ("tic_2", "cli_0", date(2024, 1, 15), "Bug", "Alta"),
        ("tic_2", "cli_0", date(2023, 12, 31), " Dúvida", None),
        ("tic_3", "cli_1", date(2024, 1, 20), "Bug Baixo", "Alta"),
        ("tic_4", "cli_1", date(2024, 2, 5), " duvida", "Baixa"),
        ("tic_5", "cli_2", None, "bug critico", "Alta"),
    ],
    USAGE: [
        ("log_1", "cli_0", date(2024, 1, 30), "financeiro", 10),
        ("log_2", "cli_0", date(2024, 1, 29), "nfe", 20),
        ("log_3", "cli_0", date(2024, 1, 29), "nfe", 30),
        ("log_4", "cli_1", date(2024, 1, 10), "relatorios", 5),
        ("log_5", "cli_9", date(2024, 1, 10), "relatorios", 7),
        ("log_6", "x_1", date(2024, 1, 10), "relatorios", 7),
        ("log_7", "cli_3", date(2024, 1, 31), None, 12),
    ],
    LABELS: [("cli_0", 0), ("cli_1", 1), ("cli_2", 1), ("cli_3", 0)],
}
EXPECTED_SAMPLE_MART = {
    "customer_id": ["cli_0", "cli_1", "cli_2", "cli_3", "cli_6"],
    "plan": ["basic", "basic", "pro", "undefined", "basic"],
    "mrr": [100.5, 123.45, None, 300.0, 50.0],
    "customer_tenure_days": [60, 244, 244, 244, None],
    "total_tickets": [2, 2, 1, 0, 0],
    "total_critical_tickets": [1, 0, 1, 0, 0],
    "tickets_last_30d": [1, 2, 0, 0, 0],
    "critical_ticket_ratio": [0.5, 0.0, 1.0, 0.0, 0.0],
    "total_logins": [3, 1, 0, 1, 0],
    "total_minutes": [60, 5, 0, 12, 0],
    "avg_session_minutes": [20.0, 5.0, 0.0, 12.0, 0.0],
    "distinct_features_used": [2, 1, 0, 0, 0],
    "used_financial_features_flag": [1, 0, 0, 0, 0],
    "days_since_last_login": [1, 21, 9999, 0, 9999],
    "days_since_last_ticket": [30, -5, 9999, 9999, 9999],
    "days_since_last_interaction": [1, -5, 9999, 0, 9999],
    "tickets_per_login": [2 / 3, 2.0, None, 0.0, None],
    "churn_status": [0, 1, 1, 0, None],
}
RELATIONS = ("stg_customers", "stg_tickets", "stg_usage", "stg_churn", mart.MART)


def test_mart_matches_hand_computed_values(spark, tmp_path):
    mart_df = mart.fct_customer_kpis(spark, write_tables(tmp_path, SAMPLE_TABLES))
    assert mart_df.schema == StructType.fromDDL(mart.MART_SCHEMA)
    assert_rows_equal(
        mart_df.select(*EXPECTED_SAMPLE_MART),
        zip(*EXPECTED_SAMPLE_MART.values(), strict=True),
    )


def test_rebuild_overwrites_all_relations_using_new_as_of(
    spark, awkward, tmp_path, target
):
    warehouse_build(spark, write_tables(tmp_path / "in", SAMPLE_TABLES), target)
    assert_rows_equal(
        add_to_catalog(spark, target, "accounts"), [("accounts", n) for n in RELATIONS]
    )
    warehouse_build(spark, awkward, target, as_of=JUNE)
    assert mart.read_published_mart(spark, target).as_of == JUNE
    for name in RELATIONS:
        assert_matches_sql(
            query_warehouse(spark, target, f"TABLE {name}"), awkward, name, JUNE
        )
        assert_matches_sql(spark.read.parquet(f"{target}/{name}"), awkward, name, JUNE)
        external_result = run_sql(target, f"FROM '{target}/{name}/**/*.parquet'")
        assert_rows_equal(
            spark.newSession().table(f"accounts.{name}"), external_result.fetchall()
        )


def test_build_fails_before_writing_when_source_is_missing(spark, tmp_path, target):
    for name in (CUSTOMERS, USAGE, TICKETS):
        add_file(tmp_path / "in", name, SAMPLE_TABLES[name])
    with pytest.raises(SourceError, match=LABELS):
        warehouse_build(spark, str(tmp_path / "in"), target)
    assert not Path(target).exists()


def test_staging_relation_can_be_built_as_view(spark, awkward, target):
    report_df = warehouse_build(spark, awkward, target, views=["stg_usage"])
    assert_matches_sql(report_df, awkward, "warehouse_build")
    assert_matches_sql(spark.table("stg_usage"), awkward, "stg_usage")
    assert not Path(target, "stg_usage").exists()


def test_union_of_valid_and_rejected_rows_equals_raw_input(spark, awkward, target):
    staging_rejects(spark, awkward, target)
    raw = read_raw(spark, awkward)
    valid_dfs = {
        CUSTOMERS: raw.customers.where(staging.is_valid_customer()),
        TICKETS: staging.earliest_copies(raw.tickets),
        USAGE: raw.usage.where(staging.is_valid_log()),
    }
    for name, valid_df in valid_dfs.items():
        rejected_df = Table(spark, target, f"{name}_rejects").read().drop("reason")
        assert_rows_equal(valid_df.union(rejected_df), raw.by_name()[name].collect())


@pytest.mark.parametrize("job", [orphan_usage, duplicate_tickets, staging_rejects])
def test_audit_results_are_unchanged_when_lookups_exceed_broadcast_limit(
    spark, awkward, monkeypatch, configure, job
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(job(spark, awkward), awkward, job.__name__)


def test_incremental_refresh_matches_full_rebuild_without_raw_tables(
    spark, awkward, tmp_path, target, stop_before_publishing
):
    initial_df = refresh.publish_refreshable_mart(spark, awkward, target, DEFAULT_AS_OF)
    assert_matches_sql(initial_df, awkward, mart.MART)
    landing_dir = str(tmp_path / "deliveries")
    add_file(landing_dir, LANDING, make_edge_case_rows()[LANDING])
    landing_df = read_source(spark, landing_dir, LANDING)

    refresh.refresh_mart(
        landing_df.where(F.col("batch_no") <= 2), target, date(2024, 2, 2)
    )
    assert set(mart.read_published_mart(spark, target).batches) == {1, 2}
    with stop_before_publishing("tickets"):
        refresh.kpi_incremental_refresh(spark, landing_dir, target)
    assert mart.read_published_mart(spark, target).as_of == date(2024, 2, 2)
    for _ in range(2):
        refreshed_df = refresh.kpi_incremental_refresh(spark, landing_dir, target)
        assert_matches_sql(
            refreshed_df,
            awkward,
            "kpi_incremental_refresh",
            refresh.DEFAULT_REFRESH_DATE,
        )


def test_refresh_rejects_different_source(spark, awkward, empty, target):
    refresh.kpi_incremental_refresh(spark, empty, target)
    with pytest.raises(SourceError, match=f"built from {empty}"):
        refresh.kpi_incremental_refresh(spark, awkward, target)


def test_refresh_fails_without_state_tables(spark, awkward, target):
    mart.fct_customer_kpis(spark, awkward, target)
    with pytest.raises(MissingTableError):
        refresh.refresh_mart(
            read_source(spark, awkward, LANDING), target, DEFAULT_AS_OF
        )
