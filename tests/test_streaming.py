"""The streams give the batch result however they are cut, stopped and restarted."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from time import monotonic, sleep

import pytest

from holdfast.ingest.records import QUARANTINE
from holdfast.plans.mart import MART_VERSIONS
from holdfast.sources.inputs import SourceError
from holdfast.sources.schemas import CUSTOMERS, LANDING, SCHEMAS, TICKETS, USAGE
from holdfast.sources.tables import Table
from holdfast.streaming import runner
from holdfast.streaming.alerts import ALERTS, stream_inactivity_alerts
from holdfast.streaming.deliveries import stream_raw_load
from holdfast.streaming.kpis import stream_customer_kpis
from holdfast.streaming.runner import STATE_STORE_SETTINGS, Pace
from holdfast.streaming.tickets import CURRENT_TICKETS, stream_ticket_dedup
from holdfast.streaming.usage import (
    DAILY_USAGE,
    WEEKLY_DEFECTS,
    stream_daily_usage,
    stream_quality_monitor,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.inputs import add_file, make_edge_case_rows, write_tables

STREAMS = (
    stream_raw_load,
    stream_ticket_dedup,
    stream_daily_usage,
    stream_quality_monitor,
    stream_inactivity_alerts,
    stream_customer_kpis,
)
STREAMED_TABLES = (USAGE, TICKETS, LANDING)
TWO_CUSTOMERS = [(account, None, "Pro", "200", None) for account in ("cli_1", "cli_2")]


@pytest.mark.parametrize(
    ("job", "interrupted"),
    [
        (stream_raw_load, QUARANTINE),
        (stream_ticket_dedup, CURRENT_TICKETS),
        (stream_daily_usage, DAILY_USAGE),
        (stream_quality_monitor, WEEKLY_DEFECTS),
        (stream_inactivity_alerts, ALERTS),
        (stream_customer_kpis, "usage_summary"),
        (stream_customer_kpis, MART_VERSIONS),
    ],
)
def test_cuts_and_stops_do_not_change_the_result(
    spark, tmp_path, target, stop_before_publishing, job, interrupted
):
    rows = make_edge_case_rows()
    source = tmp_path / "in"
    for name in rows:
        (source / f"{name}.parquet").mkdir(parents=True)
        if name not in STREAMED_TABLES:
            add_file(source, name, rows[name])

    def run_with(*parts: int):
        for part in parts:
            for name in STREAMED_TABLES:
                add_file(source, name, rows[name][part::3])
        return job(spark, str(source), target, pace=Pace(files_per_batch=1))

    before_any_file = run_with()
    assert_matches_sql(run_with(0), source, job.__name__)
    with stop_before_publishing(interrupted):
        run_with(1, 2)
    final = run_with()
    assert_matches_sql(final, source, job.__name__)
    assert before_any_file.dtypes == final.dtypes


@pytest.mark.parametrize("job", STREAMS)
def test_a_micro_batch_that_is_repeated_whole_counts_once(
    spark, awkward, tmp_path, job
):
    job(spark, awkward, str(tmp_path))
    # Without its commit record Spark takes the micro-batch to be unfinished.
    (commits,) = tmp_path.glob("stream_checkpoints/*/commits")
    for commit in commits.iterdir():
        commit.unlink()
    assert_matches_sql(job(spark, awkward, str(tmp_path)), awkward, job.__name__)
    assert (commits / "0").exists()


@pytest.mark.parametrize("job", STREAMS)
def test_a_stream_without_its_checkpoint_starts_over(spark, awkward, tmp_path, job):
    job(
        spark,
        write_tables(tmp_path / "other", make_edge_case_rows(seed=8)),
        str(tmp_path),
    )
    shutil.rmtree(tmp_path / "stream_checkpoints")
    assert_matches_sql(job(spark, awkward, str(tmp_path)), awkward, job.__name__)


@pytest.mark.parametrize("job", [stream_quality_monitor, stream_inactivity_alerts])
def test_state_that_depends_on_the_date_is_not_continued_with_another(
    spark, empty, target, job
):
    job(spark, empty, target, date(2024, 1, 31))
    with pytest.raises(ValueError, match="started with as_of=2024-01-31"):
        job(spark, empty, target, date(2024, 2, 1))


def test_a_ticket_is_withdrawn_from_the_customer_that_loses_it(spark, tmp_path, target):
    ticket = ("tic_1", "cli_1", date(2024, 1, 20), "Bug", "Alta")
    source = write_tables(
        tmp_path / "in", {CUSTOMERS: TWO_CUSTOMERS, TICKETS: [ticket]}
    )
    measures = ["customer_id", "total_tickets", "days_since_last_ticket"]
    first = stream_customer_kpis(spark, source, target).select(measures)
    assert_rows_equal(first, [("cli_1", 1, 11), ("cli_2", 0, 9999)])

    add_file(source, TICKETS, [("tic_1", "cli_2", date(2024, 1, 1), "Bug", "Alta")])
    second = stream_customer_kpis(spark, source, target).select(measures)
    assert_rows_equal(second, [("cli_1", 0, 9999), ("cli_2", 1, 30)])
    next_day = stream_customer_kpis(spark, source, target, date(2024, 2, 1)).select(
        measures
    )
    assert_rows_equal(next_day, [("cli_1", 0, 9999), ("cli_2", 1, 31)])


@pytest.mark.parametrize("job", [stream_customer_kpis, stream_inactivity_alerts])
def test_one_more_log_reads_no_stored_usage_or_tickets(
    spark, tmp_path, target, monkeypatch, job
):
    source = write_tables(tmp_path / "in", make_edge_case_rows())
    read = Table.read
    opened = set()
    job(spark, source, target)
    add_file(source, USAGE, [("one more", "cli_1000", date(2022, 1, 5), "new", 3)])
    monkeypatch.setattr(
        Table, "read", lambda table: opened.add(table.name) or read(table)
    )
    assert_matches_sql(job(spark, source, target), source, job.__name__)
    assert opened in ({MART_VERSIONS}, {ALERTS})


def test_a_change_log_appends_and_now_and_then_drops_superseded_rows(
    spark, target, monkeypatch
):
    monkeypatch.setattr(runner, "REWRITE_EVERY", 3)
    batches = [[("a", 0), (None, 0)], [(None, 1)], [("b", 2)], [("a", 3)]]
    frames = [spark.createDataFrame(rows, "k string, v int") for rows in batches]
    log = runner.ChangeLog(frames[0], ["k"], target, "things")
    stored = []
    for number in (0, 1, 2, 2, 3):
        log.write(runner.MicroBatch(frames[number], "stream", number), frames[number])
        stored.append(log.table.read().count())
        assert dict(log.current().collect()) == dict(sum(batches[: number + 1], []))
    assert stored == [2, 3, 4, 5, 3]


def test_late_logs_shorten_split_and_withdraw_alerts(spark, tmp_path, target):
    source = write_tables(tmp_path / "in", {CUSTOMERS: TWO_CUSTOMERS})

    def after_logs_on(*days: date):
        add_file(source, USAGE, [(str(day), "cli_1", day, None, None) for day in days])
        return stream_inactivity_alerts(spark, source, target)

    october = date(2023, 10, 2)
    november = date(2023, 11, 1)
    december = date(2023, 12, 1)
    assert_rows_equal(after_logs_on(october), [("cli_1", october, None, 121)])
    split = [("cli_1", october, december, 60), ("cli_1", december, None, 61)]
    assert_rows_equal(after_logs_on(december), split)
    assert_rows_equal(after_logs_on(november), split[1:])
    withdrawn = Table(spark, target, ALERTS).read().where("withdrawn")
    assert_rows_equal(
        withdrawn.select("customer_id", "last_active"), [("cli_1", october)]
    )


def test_a_paced_stream_keeps_running_and_takes_new_files(spark, tmp_path, target):
    source = write_tables(tmp_path / "in", {})
    table = Table(spark, target, CURRENT_TICKETS)

    def wait_for(n_rows: int) -> None:
        deadline = monotonic() + 120
        while not (table.exists() and table.read().count() == n_rows):
            assert monotonic() < deadline and not running.done()
            sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_ticket_dedup, spark, source, target, Pace(every="1 second")
        )
        try:
            wait_for(0)
            add_file(source, TICKETS, [("tic_1", None, None, None, None)])
            wait_for(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert running.result().count() == 1
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_files_may_arrive_in_folders_by_date(spark, tmp_path):
    logs = [(f"log_{n}", "cli_1", date(2024, 1, 1 + n % 2), "f", n) for n in range(4)]
    writer = spark.createDataFrame(logs, SCHEMAS[USAGE]).write.partitionBy("data_log")
    writer.parquet(f"{tmp_path}/{USAGE}.parquet")
    expected = [(date(2024, 1, 1), "f", 2, 2, 2), (date(2024, 1, 2), "f", 2, 4, 3)]
    assert_rows_equal(stream_daily_usage(spark, str(tmp_path)), expected)


def test_a_missing_stream_source_is_named(spark, tmp_path):
    with pytest.raises(SourceError, match=TICKETS):
        stream_ticket_dedup(spark, str(tmp_path))
