"""Tests for validating, loading and merging landing records, including recovery and replays."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.ingest import loading, merges, monitoring, records
from holdfast.plain_sql import render_statement
from holdfast.plans import refresh
from holdfast.plans.mart import fct_customer_kpis
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import (
    CUSTOMERS,
    LABELS,
    LANDING,
    RAW_SCHEMAS,
    TICKETS,
    USAGE,
)
from holdfast.sources.tables import Table
from holdfast.streaming.deliveries import stream_raw_load
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.inputs import (
    add_file,
    make_edge_case_rows,
    make_landing_record,
    write_tables,
)

# Unknown fields that are valid JSON but exceed the limits of Spark's built-in parser.
OVERSIZED = {
    ("deep", "array"): "[" * 20_000 + '"]"' + "]" * 20_000,
    ("deep", "object"): '{"a":' * 1500 + "1" + "}" * 1500,
    ("long", "number"): "9" * 5000,
    ("n" * 60_000, "null"): "null",
}
EXTRAS = [f'"{name}": {value}' for (name, _), value in OVERSIZED.items()]

# Synthetic usage payloads, some deliberately malformed, keyed by expected validation status.
PAYLOADS_BY_STATUS = {
    "ok": [
        '{"id_log":""}',
        ' \n{ "id\\u005flog" : "a" , "data_log":"0001-01-01", "minutos_na_feature":-0 }\t',
        '{"id_log":"a","data_log":null,"minutos_na_feature":-2147483648}',
        '{"id_log":"a","plano":5,"DATA_LOG":1e999,"x":{"id_log":[1]},"y":1'
        + "0" * 60
        + "}",
        *(
            f'{{{x}, "id_log":"é","data_log":"2024-01-02","minutos_na_feature":7}}'
            for x in EXTRAS
        ),
    ],
    "bad_json": [
        *(None, "", " ", "null", "7", '"{}"', '[{"id_log":"a"}]', '{"id_log":"a"'),
        *(
            "{'a':1}",
            '{"id_log":"a",}',
            '{"id_log":"a"} x',
            '{"id_log":"a"}{}',
            '{"id_log":"a"},1',
        ),
        *(
            '{"id_log":"a"}]',
            '{"id_log":"a","x":NaN}',
            '{"id_log":"a","x":01}',
            '{"id_log":"\t"}',
        ),
        *(
            f'{{"id_log":"a",{x}{end}'
            for x in EXTRAS
            for end in ("", ",}", "}x", "}]", ',"":NaN}')
        ),
        *(
            f'{{"id_log":"a","x":{"[" * 2000}{bad}{"]" * 2000}}}'
            for bad in ("1,", "[}", "01", '"')
        ),
    ],
    "missing_id": [
        "{}",
        '{"id_log":null,"data_log":5}',
        '{"ID_LOG":"a"}',
        '{"x":{"id_log":"a"}}',
    ],
    "bad_value": [
        *(
            '{"id_log":7}',
            '{"id_log":true}',
            '{"id_log":["a"]}',
            '{"id_log":{}}',
            '{"id_log":1.5}',
        ),
        *(f'{{"id_log":{value}}}' for value in list(OVERSIZED.values())[:3]),
        *(
            f'{{"id_log":"a","data_log":{day}}}'
            for day in (
                '"2023-02-29"',
                '"2024-1-2"',
                '"0000-01-01"',
                '"2024-01-02\\n"',
                '""',
                "1",
            )
        ),
        *(
            f'{{"id_log":"a","minutos_na_feature":{minutes}}}'
            for minutes in (
                "1.0",
                "1e2",
                '"1"',
                "true",
                "2147483648",
                "9" * 30,
                "9" * 2000,
            )
        ),
    ],
}


def test_validation_assigns_first_matching_status(spark, tmp_path, target):
    cases = [
        (USAGE, text, status)
        for status, texts in PAYLOADS_BY_STATUS.items()
        for text in texts
    ]
    cases += [(table, "{", "unknown_table") for table in (None, "", USAGE.upper())]
    landing = [
        make_landing_record(n, 1, table, text)
        for n, (table, text, _) in enumerate(cases)
    ]
    source = write_tables(tmp_path / "in", {LANDING: landing * 2})

    status_df = records.landing_validation(spark, source, target)
    assert_rows_equal(
        status_df,
        [(n, 1, table, status, 2) for n, (table, _, status) in enumerate(cases)],
    )
    quarantine_df = Table(spark, target, records.QUARANTINE).read()
    rejected = [case for case in cases if case[-1] != "ok"]
    assert_rows_equal(
        quarantine_df.select("target_table", "payload", "status"), rejected
    )


def test_oversized_fields_are_reported_without_affecting_other_fields(
    spark, tmp_path, target
):
    payloads = [
        f'{{{extra}, "id_log": "é\\n", "minutos_na_feature": -7}}' for extra in EXTRAS
    ]
    landing = [
        make_landing_record(n, 1, USAGE, payload) for n, payload in enumerate(payloads)
    ]
    source = write_tables(tmp_path / "in", {LANDING: landing * 2})
    report_df = monitoring.landing_schema_report(spark, source)
    expected = [("id_log", "string", 4), ("minutos_na_feature", "number", 4)]
    expected += [(*field, 1) for field in OVERSIZED]
    assert_rows_equal(report_df.select("field", "json_type", "n_records"), expected)
    loading.raw_batch_load(spark, source, target)
    assert_rows_equal(
        read_source(spark, target, USAGE), [("é\n", None, None, None, -7)] * 4
    )


def assert_loaded(spark, source, target):
    """Assert that the raw tables in ``target`` contain exactly the valid records of ``source``."""
    accepted = run_sql(source, render_statement("accepted_records"))
    for name, schema in RAW_SCHEMAS.items():
        expected = accepted.filter(f"target_table = '{name}'").select(*schema.names)
        assert_rows_equal(Table(spark, target, name).read(), expected.fetchall())


def test_load_resumes_after_partial_or_interrupted_run(
    spark, awkward, target, stop_before_publishing
):
    partial_df = loading.raw_batch_load(spark, awkward, target, through_batch=1)
    assert {row.batch_no for row in partial_df.collect()} == {1}
    with stop_before_publishing(USAGE):
        loading.raw_batch_load(spark, awkward, target, through_batch=3)
    for _ in range(2):
        totals_df = loading.raw_batch_load(spark, awkward, target)
        assert_matches_sql(totals_df, awkward, "raw_batch_load")
        assert_loaded(spark, awkward, target)


def test_new_load_overwrites_tables_with_no_incoming_rows(
    spark, awkward, tmp_path, target
):
    loading.raw_batch_load(spark, awkward, target)
    new_source = write_tables(
        tmp_path / "in",
        {LANDING: [make_landing_record(1, 9, LABELS, {"id_cliente": "a"})]},
    )
    assert_rows_equal(
        loading.raw_batch_load(spark, new_source, target), [(9, LABELS, 1, 1)]
    )
    assert_loaded(spark, new_source, target)


def test_load_ingests_late_records_and_skips_duplicates(spark, tmp_path, target):
    first_record, late_record = (
        make_landing_record(n, 1, USAGE, {"id_log": f"log_{n}"}) for n in (1, 2)
    )
    source = write_tables(tmp_path / "in", {LANDING: [first_record]})
    loading.raw_batch_load(spark, source, target)
    add_file(source, LANDING, [late_record, first_record])
    assert_rows_equal(loading.raw_batch_load(spark, source, target), [(1, USAGE, 2, 2)])
    assert_loaded(spark, source, target)


def test_late_usage_append_is_idempotent_and_preserves_existing_rows(
    spark, awkward, target
):
    loading.late_usage_append(spark, awkward, target)
    retry_stats = loading.late_usage_append(spark, awkward, target).collect()
    assert all(
        row.rows_appended == 0 and row.rows_after == row.rows_before
        for row in retry_stats
    )
    incoming_df = records.get_delivered_rows(
        read_source(spark, awkward, LANDING), USAGE
    )
    expected = read_source(spark, awkward, USAGE).collect() + incoming_df.collect()
    assert_rows_equal(read_source(spark, target, USAGE), expected)


@pytest.fixture
def deliver(tmp_path):
    """Append landing records filtered by ID and batch to the source, and return its path."""
    rows = make_edge_case_rows()
    source = write_tables(tmp_path / "in", rows | {LANDING: []})

    def append_records(predicate) -> str:
        add_file(source, LANDING, [row for row in rows[LANDING] if predicate(*row[:2])])
        return source

    return append_records


@pytest.mark.parametrize(
    ("job", "interrupted"),
    [
        (loading.raw_batch_load, USAGE),
        (loading.late_usage_append, USAGE),
        (refresh.kpi_incremental_refresh, "usage_summary"),
    ],
)
def test_incremental_runs_do_not_lose_out_of_order_records(
    spark, target, deliver, stop_before_publishing, job, interrupted
):
    # Each increment includes records received earlier than some in the previous increment.
    job(spark, deliver(lambda record_id, _: record_id % 3 == 2), target)
    with stop_before_publishing(interrupted):
        job(spark, deliver(lambda record_id, _: record_id % 3 == 1), target)
    source = deliver(lambda record_id, _: record_id % 3 != 1)
    result_df = job(spark, source, target)
    if job is loading.late_usage_append:
        expected = run_sql(source, render_statement("late_usage_append")).select(
            "month", "rows_after"
        )
        assert_rows_equal(result_df.select("month", "rows_after"), expected.fetchall())
        assert result_df.where("rows_after != rows_before + rows_appended").isEmpty()
    else:
        assert_matches_sql(
            result_df, source, job.__name__, refresh.DEFAULT_REFRESH_DATE
        )
    if job is loading.raw_batch_load:
        assert_loaded(spark, source, target)


def test_ingested_records_can_be_archived_between_loads(spark, awkward, target):
    landing_df = read_source(spark, awkward, LANDING).withColumn(
        "received_at", F.current_timestamp()
    )
    for remainder in (1, 0, 1):
        loading.load_batches(
            landing_df.where(F.col("record_id") % 2 == remainder), target, "nightly"
        )
    assert_loaded(spark, awkward, target)


def test_merges_are_order_independent_and_idempotent(spark, target, deliver):
    for batch_no in (3, 1, 4, 2, 1):
        source = deliver(lambda _, batch, batch_no=batch_no: batch == batch_no)
        customers_df = merges.customer_upsert(spark, source, target)
        tickets_df = merges.ticket_merge(spark, source, target)
    assert_matches_sql(customers_df, source, "customer_upsert")
    expected = run_sql(source, render_statement("ticket_merge")).fetchall()
    assert_rows_equal(tickets_df, [(*row[:-1], "unchanged") for row in expected])


def test_interrupted_customer_upsert_leaves_table_unchanged(
    spark, target, deliver, stop_before_publishing
):
    source = deliver(lambda *_: False)
    merges.customer_upsert(spark, source, target)
    with stop_before_publishing(f"{CUSTOMERS}_merged"):
        merges.customer_upsert(spark, deliver(lambda *_: True), target)
    assert_rows_equal(
        read_source(spark, target, CUSTOMERS), make_edge_case_rows()[CUSTOMERS]
    )
    assert_matches_sql(
        merges.customer_upsert(spark, source, target), source, "customer_upsert"
    )


def test_loads_and_merges_can_share_a_target(spark, target, deliver):
    source = deliver(lambda _, batch: batch <= 2)
    for job in (loading.raw_batch_load, merges.customer_upsert, merges.ticket_merge):
        job(spark, source, target)
    loading.raw_batch_load(spark, deliver(lambda _, batch: batch > 2), target)
    assert_loaded(spark, source, target)
    staged = [
        row[:-1] for row in run_sql(source, render_statement("ticket_merge")).fetchall()
    ]
    assert_rows_equal(spark.read.parquet(f"{target}/stg_tickets"), staged)

    columns = ["customer_id", "plan", "mrr", "total_tickets", "total_critical_tickets"]
    expected = run_sql(source, render_statement("kpi_incremental_refresh")).select(
        *columns
    )
    assert_rows_equal(
        fct_customer_kpis(spark, target, target).select(columns), expected.fetchall()
    )


@pytest.mark.parametrize("load", [loading.raw_batch_load, stream_raw_load])
def test_mart_uses_latest_loaded_record_per_customer(spark, tmp_path, target, load):
    source = write_tables(tmp_path / "in", {LANDING: make_edge_case_rows()[LANDING]})
    load(spark, source, target)
    assert_matches_sql(
        fct_customer_kpis(spark, target, target), source, "kpi_incremental_refresh"
    )


def test_undated_record_overwrites_existing_ticket(spark, tmp_path):
    existing = ("tic_1", "cli_1", date(2023, 5, 1), "Bug", "Alta")
    incoming = make_landing_record(
        1, 1, TICKETS, {"id_chamado": "tic_1", "id_cliente": "cli_2"}
    )
    source = write_tables(tmp_path, {TICKETS: [existing], LANDING: [incoming]})
    expected = ("tic_1", "cli_2", None, "other", "Não Definida", "updated")
    assert_rows_equal(merges.ticket_merge(spark, source), [expected])
