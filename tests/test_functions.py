"""Unit tests for column expressions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from holdfast.functions.dates import days_since, month_ends, utc_date
from holdfast.functions.money import parse_amount, parse_brazilian_amount
from holdfast.functions.numbers import safe_corr, percent, safe_divide, total
from holdfast.functions.risk import percent_label, recommended_action, risk_band
from holdfast.functions.text import normalize
from holdfast.plans.staging import is_valid_log, staged_plan, staged_ticket_type


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Assert that an expression maps each key of ``cases`` to its value, with ANSI on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_maps(function, cases: dict, schema: str = "x string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], schema)
        assert dict(df.select(df[0], function(df[0])).collect()) == cases

    return assert_maps


def test_parse_amount_accepts_decimals_with_optional_currency_symbol(check):
    valid = {
        "100.5": 100.5,
        "R$ 123,45": 123.45,
        " 5\u00a0": 5.0,
        "1e3": 1000.0,
        "-.5": -0.5,
    }
    invalid = [
        "R$ 1.234,50",
        "R$123,45",
        "1.0f",
        "0x1p3",
        "nan",
        "inf",
        "1e999",
        "",
        None,
    ]
    invalid.append("\N{FULLWIDTH DIGIT FIVE}")
    check(parse_amount, valid | dict.fromkeys(invalid))


def test_parse_brazilian_amount_uses_dot_as_thousands_separator(check):
    valid = {"R$ 1.234,50": 1234.5, "R$123,45": 123.45, " R$\u00a0-1,5\n": -1.5}
    valid["100.000.000.000.000,0"] = 1e14
    invalid = [
        "12.34,50",
        "r$ 5,00",
        "1.234",
        "1,234",
        "1.000.000.000.000.000,0",
        "",
        None,
    ]
    check(parse_brazilian_amount, valid | dict.fromkeys(invalid))


def test_normalize_trims_unicode_whitespace_and_keeps_accents(check):
    cases = {
        " BÁSICO ": "básico",
        "\u00a0A  b\u3000": "a  b",
        "\u200bx": "\u200bx",
        None: None,
    }
    check(normalize, cases)


def test_staged_plan_maps_only_known_spellings(check):
    known = {
        " basic": "basic",
        "Básico": "basic",
        "Proo": "pro",
        "ENTERPRISE": "enterprise",
    }
    check(
        staged_plan,
        known | dict.fromkeys(["gold", "Ba\u0301sico", "", None], "undefined"),
    )


def test_staged_ticket_type_maps_minor_bugs_and_unaccented_questions_to_other(check):
    known = {
        "Bug Crítico": "bug",
        " Dúvida": "question",
        "solicitação": "feature_request",
    }
    check(
        staged_ticket_type,
        known | dict.fromkeys(["Bug Baixo", " duvida", None], "other"),
    )


def test_customer_id_requires_prefix_and_at_least_one_character(check):
    valid = dict.fromkeys(["cli_7", "cli-7", "cliX", "cli\n"], True)
    invalid = dict.fromkeys(["cli", "CLI_7", " cli_7", "x_7", "", None], False)
    check(lambda _: is_valid_log(), valid | invalid, "id_cliente string")


def test_days_since_is_negative_for_future_dates_and_9999_for_null(check):
    cases = {
        date(2024, 1, 31): 0,
        date(2024, 1, 1): 30,
        date(2024, 2, 5): -5,
        None: 9999,
    }
    check(lambda day: days_since(day, F.lit(date(2024, 1, 31))), cases, "x date")


def test_utc_date_ignores_session_time_zone(check, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(year, 12, 31, 23, 59, tzinfo=timezone.utc) for year in (1969, 2023)
    ]
    cases = {int(ts.timestamp()): ts.date() for ts in timestamps}
    check(lambda seconds: utc_date(F.timestamp_seconds(seconds)), cases, "x bigint")


def test_risk_band_lower_bounds_are_inclusive(check):
    bands = {
        1.0: "high",
        0.5: "high",
        0.4999: "medium",
        0.3: "medium",
        0.2999: "low",
        0.0: "low",
    }
    check(risk_band, bands | {None: None}, "x double")
    actions = {
        0.5: "engage_now",
        0.3: "monitor_and_check_in",
        0.0: "maintain_and_upsell",
    }
    check(recommended_action, actions | {None: None}, "x double")


def test_percent_label_has_one_decimal_place(check):
    cases = {0.0: "0.0%", 1e-9: "0.0%", 19 / 60: "31.7%", 0.99999: "100.0%", None: None}
    check(percent_label, cases, "x double")


def test_division_by_zero_returns_null(check):
    check(
        lambda divisor: safe_divide(F.lit(1), divisor),
        {2: 0.5, 0: None, None: None},
        "x int",
    )
    check(lambda divisor: percent(F.lit(1), divisor), {8: 12.5, 0: None}, "x int")


def test_aggregates_handle_constant_and_empty_input(spark):
    df = spark.range(3).withColumn("same", F.lit(0.1))
    assert df.agg(safe_corr("id", "same"), safe_corr("id", -df.id)).first() == (
        None,
        -1,
    )
    assert df.where("id < 0").agg(total("id"), safe_corr("id", "id")).first() == (
        0,
        None,
    )


def test_month_ends_count_back_from_last_complete_month():
    assert month_ends(date(2024, 3, 30), 2) == [date(2024, 1, 31), date(2024, 2, 29)]
    assert month_ends(date(2024, 1, 31), 2) == [date(2023, 12, 31), date(2024, 1, 31)]
