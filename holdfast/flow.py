"""Restartable end-to-end pipelines: landing batches to the mart, and raw tables to risk scores."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.dates import utc_today
from holdfast.functions.numbers import bigint
from holdfast.ingest.loading import (
    get_current_load_id,
    load_batches,
    list_loaded_batches,
    read_loaded_tables,
)
from holdfast.ingest.merges import to_unversioned_rows
from holdfast.ml.model import DEFAULT_BOOSTING, Boosting
from holdfast.ml.splits import TRAIN
from holdfast.ml.training import PREDICTIONS, train_on_published_mart
from holdfast.operators.concurrency import map_concurrently, run_concurrently
from holdfast.operators.reshape import (
    explode_records,
    create_single_row_df,
    union_by_name,
)
from holdfast.plans.mart import MART, read_mart
from holdfast.plans.refresh import DEFAULT_REFRESH_DATE
from holdfast.plans.warehouse import publish_warehouse
from holdfast.scoring.portfolio import score_portfolio
from holdfast.sources.inputs import merged_table, read_raw, read_source
from holdfast.sources.schemas import LANDING
from holdfast.sources.scratch import job_folder
from holdfast.sources.tables import Table, publish
from holdfast.sources.versions import Versions

log = logging.getLogger(__name__)

PROGRESS_TABLE = "run_progress"


class RunContext(NamedTuple):
    spark: SparkSession
    source: str
    target: str
    as_of: date
    settings: Boosting


# A stage runs one pipeline step and returns its stored input and output as DataFrames.
Stage = Callable[[RunContext], tuple[DataFrame, DataFrame]]


def _load(run: RunContext) -> tuple[DataFrame, DataFrame]:
    raw = read_raw(run.spark, run.source).by_name()

    def copy_table(name: str) -> DataFrame:
        # Overwrite any merged table from earlier loads, or it would be read instead of the copy.
        if (merged := merged_table(run.spark, run.target, name)).exists():
            merged.replace(to_unversioned_rows(raw[name]), seeded=True)
        return publish(raw[name], run.target, name)

    tables = (
        [*raw.values()]
        if run.source == run.target
        else map_concurrently(run.spark, copy_table, raw)
    )
    return union_by_name(tables), union_by_name(tables)


def _transform(run: RunContext) -> tuple[DataFrame, DataFrame]:
    raw = read_raw(run.spark, run.target)
    return (
        union_by_name(raw),
        publish_warehouse(raw, run.source, run.target, run.as_of)[MART],
    )


def _train(run: RunContext) -> tuple[DataFrame, DataFrame]:
    train_on_published_mart(run.spark, run.target, run.settings)
    examples = Table(run.spark, run.target, PREDICTIONS).read()
    return examples, examples.where(F.col("split") == TRAIN)


def _score(run: RunContext) -> tuple[DataFrame, DataFrame]:
    return read_mart(run.spark, run.target), score_portfolio(run.spark, run.target)


STAGES: dict[str, Stage] = {
    "load": _load,
    "transform": _transform,
    "train": _train,
    "score": _score,
}


def raw_to_risk_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    settings: Boosting = DEFAULT_BOOSTING,
    run_id: str = "",
) -> DataFrame:
    """Copy the raw tables, build the mart, train the model and score every customer.

    Each stage reads the output of earlier stages and is checkpointed under ``target`` on
    completion. A rerun with the same arguments resumes after the last completed stage; any other
    run, such as one with a new ``run_id``, starts from the beginning. To process batches already
    loaded into ``target``, pass that folder as ``source`` too, which skips the copy.
    """
    run = RunContext(spark, str(source), job_folder(spark, target), as_of, settings)
    progress = Versions(spark, run.target, PROGRESS_TABLE)
    run_key = {
        "id": run_id,
        "source": run.source,
        "as_of": as_of.isoformat(),
        **asdict(settings),
    }
    checkpoint = progress.notes
    completed_stages = (
        checkpoint["finished"] if checkpoint.get("run") == run_key else {}
    )

    def save_checkpoint() -> None:
        progress.advance(
            progress.current(), notes={"run": run_key, "finished": completed_stages}
        )

    # Invalidate a different run's checkpoint before overwriting any of its output.
    save_checkpoint()
    for name, stage in STAGES.items():
        if name in completed_stages:
            log.info("Stage %s has already finished", name)
            continue
        input_df, output_df = stage(run)
        completed_stages[name] = run_concurrently(
            spark, input_df.count, output_df.count
        )
        save_checkpoint()

    records = (
        {
            "stage_no": stage_no,
            "stage": name,
            "rows_in": bigint(n_in),
            "rows_out": bigint(n_out),
        }
        for stage_no, (name, (n_in, n_out)) in enumerate(
            completed_stages.items(), start=1
        )
    )
    return create_single_row_df(spark).select(explode_records(records))


def nightly_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load new batches, then publish the staging tables and the mart, as of today by default.

    Each run continues the incremental load in ``target``, regardless of the source folder, so
    records may arrive out of order or more than once. All loaded rows are retained, and the latest
    version of each account and label is staged. Rerun the job to resume after an interruption.
    """
    as_of = as_of or utc_today()
    target = job_folder(spark, target)
    load_id = get_current_load_id(spark, target) or str(source)
    load_batches(read_source(spark, source, LANDING), target, load_id)
    raw = read_loaded_tables(spark, target)
    batches = list_loaded_batches(spark, target)
    return publish_warehouse(raw, target, target, as_of, includes=batches)[MART]


def deliveries_to_mart_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run `nightly_run` as of 2024-02-20, the last batch date, so that results are reproducible."""
    return nightly_run(spark, source, target, DEFAULT_REFRESH_DATE)
