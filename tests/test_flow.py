"""End-to-end tests for the pipeline and the CLI."""

from datetime import date, datetime, timezone

import pytest

from holdfast import cli
from holdfast.flow import raw_to_risk_run
from holdfast.ingest.loading import raw_batch_load
from holdfast.jobs import JOBS
from holdfast.ml.features import MissingClassError
from holdfast.ml.model import MODEL, Boosting, load_model
from holdfast.plans.mart import MART_VERSIONS, read_published_mart
from holdfast.scoring.portfolio import SCORES, portfolio_scoring
from holdfast.sources.schemas import USAGE
from holdfast.sources.versions import Versions
from tests.comparing import assert_matches_sql

TWO_TREES = Boosting(trees=2)


def count_published_versions(spark, target: str) -> list[int]:
    """Return the number of published versions of the main output of each of the four stages."""
    outputs = (USAGE, MART_VERSIONS, MODEL, SCORES)
    return [Versions(spark, target, name).current()["number"] for name in outputs]


def test_restart_skips_completed_stages(spark, awkward, target, stop_before_publishing):
    with stop_before_publishing(MODEL):
        raw_to_risk_run(spark, awkward, target, settings=TWO_TREES)
    assert count_published_versions(spark, target) == [1, 1, 0, 0]
    for _ in range(2):
        report = raw_to_risk_run(spark, awkward, target, settings=TWO_TREES)
        assert_matches_sql(report, awkward, "raw_to_risk_run")
        assert count_published_versions(spark, target) == [1, 1, 1, 1]
    raw_to_risk_run(spark, awkward, target, date(2024, 2, 1), TWO_TREES)
    assert count_published_versions(spark, target) == [2, 2, 2, 2]


def test_pipeline_reuses_loaded_batches_without_copying(spark, awkward, target):
    raw_batch_load(spark, awkward, target)
    raw_to_risk_run(spark, target, target, settings=TWO_TREES)
    assert count_published_versions(spark, target) == [1, 1, 1, 1]
    scored_ids = [
        row.customer_id for row in portfolio_scoring(spark, target, target).collect()
    ]
    assert len(scored_ids) == len(set(scored_ids)) > 20


def test_failed_stage_blocks_downstream_stages(spark, empty, target):
    with pytest.raises(MissingClassError):
        raw_to_risk_run(spark, empty, target)
    assert count_published_versions(spark, target) == [1, 1, 0, 0]


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        assert job.__name__ in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert "--output" in capsys.readouterr().out


def test_cli_option_types_match_job_parameters():
    command = "churn_model_tuning --source in --as-of 2024-02-29 --depths 2 4 --learning-rates 0.5"
    options = cli.build_parser().parse_args(command.split())
    assert (options.as_of, options.target) == (date(2024, 2, 29), None)
    assert (options.depths, options.learning_rates) == ([2, 4], [0.5])


def test_as_of_today_resolves_to_current_utc_date():
    before = datetime.now(timezone.utc).date()
    options = cli.build_parser().parse_args(
        "portfolio_scoring --source in --as-of today".split()
    )
    assert before <= options.as_of <= datetime.now(timezone.utc).date()


def test_cli_runs_job_and_prints_result(spark, awkward, target, capsys):
    path_args = ["--source", awkward, "--target", target]
    cli.main(["churn_model_train", *path_args, "--as-of", "2023-12-31", "--trees", "2"])
    assert "weighted_avg" in capsys.readouterr().out
    assert read_published_mart(spark, target).as_of == date(2023, 12, 31)
    assert load_model(spark, target).settings == TWO_TREES


def test_cli_writes_full_result_to_output_path(spark, awkward, target):
    cli.main(["feature_outliers", "--source", awkward, "--output", target])
    assert_matches_sql(spark.read.parquet(target), awkward, "feature_outliers")


def test_cli_exits_with_clear_error_on_missing_input(spark, target):
    with pytest.raises(
        SystemExit, match=f"score_portfolio: No model is saved at {target}"
    ):
        cli.main(["score_portfolio", "--warehouse", target])
