"""Physical plan tests: scans and shuffles in the jobs that read the largest tables."""

import re

import pytest

from holdfast.analysis.engagement import usage_trend
from holdfast.analysis.health import risk_bands
from holdfast.ingest.records import get_delivered_rows
from holdfast.plans.mart import open_mart
from holdfast.plans.staging import stg_tickets, stg_usage
from holdfast.scoring.explanations import score_explanations
from holdfast.scoring.portfolio import retention_worklist, revenue_at_risk
from holdfast.scoring.scenarios import what_if_scoring
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import LANDING, TICKETS
from tests.comparing import physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def shuffle_keys(df) -> list[str]:
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", physical_plan(df))
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_stg_usage_pushes_down_filter_without_shuffle(spark, source):
    usage_df = stg_usage(spark, source)
    assert "StringStartsWith(id_cliente,cli)" in physical_plan(usage_df)
    assert shuffle_keys(usage_df) == []


def test_mart_joins_reuse_aggregate_partitioning(spark, source):
    expected = ["customer_id"] * 4 + ["customer_id, feature_used", "id_chamado"]
    assert shuffle_keys(open_mart(spark, source)) == expected


def test_risk_bands_prunes_unused_tables_and_columns(spark, source):
    plan = physical_plan(risk_bands(spark, source))
    assert "struct<id_cliente:string,data_log:date>" in plan
    assert TICKETS not in plan and "feature_usada" not in plan


def test_date_range_filter_is_pushed_down(spark, source):
    assert "GreaterThanOrEqual(data_log,2023-12-03)" in physical_plan(
        usage_trend(spark, source)
    )


def test_payloads_are_filtered_at_scan_and_parsed_once(spark, source):
    plan = physical_plan(
        get_delivered_rows(read_source(spark, source, LANDING), TICKETS)
    )
    assert f"EqualTo(target_table,{TICKETS})" in plan and plan.count("parseJson") == 1


def test_valid_payloads_are_not_shuffled(spark, source):
    (key,) = shuffle_keys(
        get_delivered_rows(read_source(spark, source, LANDING), TICKETS)
    )
    assert "id_chamado" in key and "status" in key


@pytest.mark.parametrize("job", [revenue_at_risk, retention_worklist, what_if_scoring])
def test_scoring_prunes_unused_mart_columns(spark, source, warehouse, job):
    scans = re.findall("ReadSchema: .*", physical_plan(job(spark, source, warehouse)))
    assert scans and not re.search(
        "company_name|contract_date|tickets_per_login", "".join(scans)
    )


def test_worklist_filter_is_pushed_down_to_every_scan(spark, source, warehouse):
    plan = physical_plan(retention_worklist(spark, source, warehouse))
    assert plan.count("GreaterThan(mrr,0.0)") == plan.count("PushedFilters") == 2


def test_window_group_limit_is_applied_before_shuffle(spark, source, warehouse):
    assert "row_number(), 1, Partial" in physical_plan(stg_tickets(spark, source))
    worklist_df = retention_worklist(spark, source, warehouse)
    assert "row_number(), 100, Partial" in physical_plan(worklist_df)


def test_explanations_use_one_python_udf_and_no_shuffle(spark, source, warehouse):
    plan = physical_plan(score_explanations(spark, source, warehouse))
    assert plan.count("look_up_credits(") == 1 and "Exchange" not in plan
