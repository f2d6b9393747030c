"""Tests for jobs with no exact SQL equivalent: the EDA report, approximations and review sample."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from holdfast.analysis import exploration, sketches
from holdfast.analysis.health import health_band_outcomes
from holdfast.audit.review import ticket_review_sample
from holdfast.plain_sql import render_statement
from holdfast.plans.mart import fct_customer_kpis
from holdfast.sources.inputs import SourceError
from holdfast.sources.schemas import TICKETS, USAGE
from holdfast.sources.tables import Table
from tests.comparing import assert_matches_sql, run_sql
from tests.inputs import write_tables


@pytest.fixture(params=["source", "awkward", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_report(spark, manifest_df, source, target):
    n_mart_rows = len(run_sql(source, render_statement("stg_customers")))
    entries = manifest_df.collect()
    assert len({entry.report_table for entry in entries}) == 7
    for name, *counts in entries:
        report_df = Table(spark, f"{target}/reports", name).read()
        assert_matches_sql(report_df, source, name)
        assert counts == [report_df.count(), n_mart_rows, 19]


def test_report_handles_missing_mart_and_is_overwritten_on_rerun(
    spark, awkward, empty, target, caplog
):
    assert_report(spark, exploration.write_report(spark, target), empty, target)
    assert "No mart is published" in caplog.text
    assert_report(
        spark, exploration.churn_eda_report(spark, awkward, target), awkward, target
    )


def test_analyses_reuse_published_mart_only_when_as_of_date_matches(
    spark, awkward, target
):
    fct_customer_kpis(spark, awkward, target)
    assert_matches_sql(
        exploration.column_profile(spark, target), awkward, "column_profile"
    )
    assert_matches_sql(
        exploration.churn_rate_by_plan(spark, target), awkward, "churn_rate_by_plan"
    )
    with pytest.raises(SourceError):
        exploration.column_profile(spark, target, date(2024, 2, 1))


def test_healthier_bands_have_lower_churn_rates(spark, source):
    bands = health_band_outcomes(spark, source).orderBy("churn_rate_pct").collect()
    assert [band.health_band for band in bands] == ["healthy", "watch", "at_risk"]


def test_approx_quartiles_are_within_rank_error(spark, tables):
    feature_values = run_sql(tables, render_statement("fenced_values"))
    groups = feature_values.aggregate("feature, churn_status, list(value)").fetchall()
    values_by_group = {(feature, status): values for feature, status, values in groups}
    actual = exploration.approx_box_stats(spark, tables).collect()
    assert sorted(row[:2] for row in actual) == sorted(values_by_group)
    for feature, status, n, min_value, *quartiles, max_value in actual:
        values = values_by_group[feature, status]
        assert (n, min_value, max_value) == (len(values), min(values), max(values))
        rank_error = 0.01 + 2 / n
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            lower, upper = np.quantile(
                values, np.clip([p - rank_error, p + rank_error], 0, 1)
            )
            assert lower <= estimate <= upper


def test_active_customers_are_estimated_from_stored_daily_sketches(
    spark, tables, target
):
    usage = run_sql(tables, render_statement("stg_usage")).filter(
        "log_date IS NOT NULL"
    )
    exact_counts = {
        (grain, start): counts
        for grain in ("day", "week", "month")
        for start, *counts in usage.aggregate(
            f"date_trunc('{grain}', log_date)::DATE, count(*), count(DISTINCT customer_id)"
        ).fetchall()
    }
    actual = sketches.approx_active_customers(spark, tables, target).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact_counts)
    for grain, start, n_logs, estimate in actual:
        expected_logs, expected_customers = exact_counts[grain, start]
        assert n_logs == expected_logs and estimate == pytest.approx(
            expected_customers, rel=0.05
        )
    sketches_df = Table(spark, target, sketches.DAILY_SKETCHES).read()
    assert sketches_df.count() == sum(grain == "day" for grain, _ in exact_counts)


def test_finds_all_heavy_hitters_with_exact_counts(spark, tables):
    ids = run_sql(
        tables, f"SELECT id_cliente FROM {USAGE} WHERE id_cliente IS NOT NULL"
    )
    counts = Counter(customer_id for (customer_id,) in ids.fetchall())
    n_rows = counts.total()
    expected = {
        (customer_id, n, n / n_rows, n_rows)
        for customer_id, n in counts.items()
        if n / n_rows >= 0.0025
    }
    assert (
        set(map(tuple, sketches.approx_heavy_customers(spark, tables).collect()))
        == expected
    )


def test_raw_profile_is_exact_except_for_distinct_counts(spark, tables):
    actual = sketches.approx_raw_profile(spark, tables).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 17
    for table, column, n_rows, n_null, max_length, n_distinct in actual:
        values = [
            value
            for (value,) in run_sql(tables, f"SELECT {column} FROM {table}").fetchall()
        ]
        expected_max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        assert (n_rows, n_null, max_length) == (
            len(values),
            values.count(None),
            expected_max_length,
        )
        assert n_distinct == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_review_sample_is_one_percent_of_staged_tickets(spark, tables):
    staged = run_sql(tables, render_statement("stg_tickets")).fetchall()
    sample = ticket_review_sample(spark, tables).collect()
    assert len(set(sample)) == len(sample) == len(staged) // 100
    assert set(map(tuple, sample)) <= set(staged)
    sample_counts = Counter(row.ticket_type for row in sample)
    for ticket_type, n in Counter(row[3] for row in staged).items():
        expected_count = n * len(sample) / len(staged)
        assert (
            abs(sample_counts[ticket_type] - expected_count)
            <= 5 * math.sqrt(expected_count) + 3
        )


def test_review_sample_returns_one_row_for_small_input(spark, tmp_path):
    source = write_tables(
        tmp_path, {TICKETS: [(key, None, None, None, None) for key in "aab"]}
    )
    assert ticket_review_sample(spark, source).count() == 1
