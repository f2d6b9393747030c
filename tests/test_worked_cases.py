"""Tests for the analysis jobs on small synthetic datasets with hand-computed expected results."""

from datetime import date

from holdfast.analysis.health import health_score
from holdfast.analysis.lifecycle import onboarding_outcomes, silence_survival
from holdfast.analysis.revenue import plan_migrations
from holdfast.plans.mart import fct_customer_kpis
from holdfast.sources.schemas import CUSTOMERS, LABELS, LANDING, USAGE
from tests.comparing import assert_rows_equal
from tests.inputs import make_landing_record, write_tables


def january(day: int) -> date:
    return date(2024, 1, day)


def account(
    number: int, plan: str = "Pro", mrr: str = "200", signed=january(1)
) -> tuple:
    return f"cli_{number}", None, plan, mrr, signed


def make_usage_logs(dates_by_account: dict[int, list[date]]) -> list[tuple]:
    return [
        (f"{n} {day}", f"cli_{n}", day, "f", 1)
        for n in dates_by_account
        for day in dates_by_account[n]
    ]


def test_future_dated_log_does_not_make_inactive_account_healthy(
    spark, tmp_path, target
):
    usage = make_usage_logs(
        {1: [january(3), date(2024, 3, 1)], 2: [january(3)], 3: [date(2024, 3, 1)]}
    )
    source = write_tables(
        tmp_path / "in", {CUSTOMERS: [*map(account, (1, 2, 3))], USAGE: usage}
    )
    columns = ["customer_id", "usage_score", "recency_score", "health_band"]
    expected_scores = [
        ("cli_1", 12.5, 25.0),
        ("cli_2", 12.5, 25.0),
        ("cli_3", 0.0, 0.0),
    ]
    assert_rows_equal(
        health_score(spark, source).select(columns),
        [(*row, "at_risk") for row in expected_scores],
    )

    fct_customer_kpis(spark, source, target)
    mart_only_df = health_score(spark, target).select("customer_id", "recency_score")
    assert_rows_equal(mart_only_df, [("cli_1", 0.0), ("cli_2", 25.0), ("cli_3", 0.0)])


def test_time_to_first_use_is_measured_from_contract_date(spark, tmp_path):
    customers = [*map(account, range(1, 6)), account(6, signed=date(2023, 12, 31))]
    customers += [
        account(7, "Basic"),
        account(8, signed=None),
        account(9, signed=date(2024, 2, 1)),
    ]
    usage_dates = {
        1: [january(1), january(20)],
        2: [january(8)],
        3: [date(2023, 12, 25), january(9)],
        4: [january(31)],
        5: [date(2024, 2, 1)],
        6: [january(31)],
    }
    labels = [("cli_1", 0), ("cli_2", 1), ("cli_3", 1), ("cli_5", 1), ("cli_6", 0)]
    source = write_tables(
        tmp_path,
        {CUSTOMERS: customers, USAGE: make_usage_logs(usage_dates), LABELS: labels},
    )
    expected = [
        ("pro", "first_week", 2, 3.5, 50.0),
        ("pro", "first_month", 2, 19.0, 100.0),
        ("pro", "later", 1, 31.0, 0.0),
        ("pro", "not_yet", 1, None, 100.0),
        ("basic", "not_yet", 1, None, None),
    ]
    assert_rows_equal(onboarding_outcomes(spark, source), expected)


def test_open_inactivity_gaps_are_right_censored(spark, tmp_path):
    # Closed gaps: 2, 2, 5 and 9 days. Open gaps: 5 and 12 days. Account 4 has no customer record.
    active_days = {1: [17, 19, 19, 21, 26], 2: [22, 31], 3: [19], 4: [1, 2]}
    usage = make_usage_logs(
        {number: [*map(january, days)] for number, days in active_days.items()}
    )
    source = write_tables(
        tmp_path, {CUSTOMERS: [*map(account, (1, 2, 3))], USAGE: usage}
    )
    expected = [
        (2, 2, 0, 6, 1 / 3, 2 / 3),
        (5, 1, 1, 4, 1 / 4, 1 / 2),
        (9, 1, 0, 2, 1 / 2, 1 / 4),
        (12, 0, 1, 1, 0.0, 1 / 4),
    ]
    assert_rows_equal(silence_survival(spark, source), expected)


def test_plan_migrations_count_each_account_once_using_latest_record(spark, tmp_path):
    customers = [
        account(1, "Basic", "50"),
        account(2, "Basic", "60"),
        account(3),
        account(4),
    ]
    changes = [
        (2, 1, "Pro", "250"),
        (1, 1, "Enterprise", "2000"),
        (1, 2, " proo", "R$ 300,50"),
        (1, 3, "Pro", "Inválido"),
        (1, 5, "Basic", "70"),
    ]
    landing_records = [
        make_landing_record(
            n,
            batch,
            CUSTOMERS,
            {"id_cliente": f"cli_{number}", "plano": plan, "mrr_raw": mrr},
        )
        for n, (batch, number, plan, mrr) in enumerate(changes)
    ]
    source = write_tables(tmp_path, {CUSTOMERS: customers, LANDING: landing_records})
    expected = [
        ("basic", "pro", 2, 110.0, 550.5),
        ("pro", "pro", 1, 200.0, 200.0),
        ("pro", None, 1, 200.0, 0.0),
        (None, "basic", 1, 0.0, 70.0),
    ]
    assert_rows_equal(plan_migrations(spark, source), expected)
