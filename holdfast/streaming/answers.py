"""Streaming scoring of scenario requests."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.ml.model import load_model, get_model_version
from holdfast.ml.training import ensure_trained_warehouse
from holdfast.scoring.scenarios import evaluate_scenarios
from holdfast.sources.schemas import SCENARIOS
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    checkpoint_path,
    get_pinned_value,
    read_stream,
    run_stream,
)

SCENARIO_RESULTS = "scenario_answers"


def score_scenario_stream(
    spark: SparkSession,
    source: str,
    warehouse: str,
    pace: Pace = AVAILABLE_NOW,
    name: str = SCENARIO_RESULTS,
) -> DataFrame:
    """Append one result per incoming scenario, using the model version pinned on the first run.

    A restart loads the same version, even if another has been trained since. The query needs no
    state or shuffle, and Spark's file sink guarantees exactly-once output. To score with a newer
    model, start a stream under another ``name``.
    """
    checkpoint = checkpoint_path(warehouse, name)
    version = get_pinned_value(
        spark, checkpoint, "model_version", str(get_model_version(spark, warehouse))
    )
    model = load_model(spark, warehouse, version=int(version))
    results = evaluate_scenarios(model, read_stream(spark, source, SCENARIOS, pace))
    path = f"{warehouse}/{name}"
    writer = results.writeStream.format("parquet").option("path", path)
    run_stream(writer, spark, checkpoint, pace)
    return spark.read.schema(results.schema).parquet(path)


def stream_scenario_scoring(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish the churn risk or rejection reason for each incoming scenario."""
    return score_scenario_stream(
        spark, source, ensure_trained_warehouse(spark, source, target), pace
    )
