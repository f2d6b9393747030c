"""Evaluation metrics for predictions and scores. All metrics are exact, even with tied scores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.labels import CLASSES, LABEL, is_churned
from holdfast.functions.numbers import coalesce_zero, safe_divide, total
from holdfast.ml.features import model_frame
from holdfast.ml.model import DECISION_THRESHOLD, PROBABILITY
from holdfast.operators.ranking import rank_auc, rank_values, add_running_totals
from holdfast.operators.reshape import explode_records

# Heuristic baseline a model must beat: predict churn after more than this many idle days.
IDLE_DAYS = 30


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce_zero(safe_divide(numerator, denominator))


def compute_class_metrics(df: DataFrame, prediction: Column) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy.

    Weighted averages use class support. A metric with a zero denominator is reported as 0.
    """
    actual = F.col(LABEL)

    def build_metrics_struct(label: int) -> Column:
        support = F.count_if(actual == label)
        n_predicted = F.count_if(prediction == label)
        tp = F.count_if((actual == label) & (prediction == label))
        return F.struct(
            _ratio_or_zero(tp, n_predicted).alias("precision"),
            _ratio_or_zero(tp, support).alias("recall"),
            _ratio_or_zero(2 * tp, n_predicted + support).alias("f1"),
            support.alias("support"),
        )

    metrics_df = df.agg(
        F.array(*map(build_metrics_struct, CLASSES)).alias("classes"),
        F.count("*").alias("n_rows"),
        _ratio_or_zero(F.count_if(prediction == actual), F.count("*")).alias(
            "accuracy"
        ),
    )
    metric_names = ("precision", "recall", "f1")
    n_rows = F.col("n_rows")
    class_metrics = [F.col("classes")[index] for index in range(len(CLASSES))]
    macro_avg = {
        name: sum(c[name] for c in class_metrics) / len(class_metrics)
        for name in metric_names
    }
    weighted_avg = {
        name: _ratio_or_zero(sum(c[name] * c.support for c in class_metrics), n_rows)
        for name in metric_names
    }
    records = [
        {
            "label": str(label),
            **{name: c[name] for name in metric_names},
            "support": c.support,
        }
        for label, c in zip(CLASSES, class_metrics, strict=True)
    ]
    records.append({"label": "macro_avg", **macro_avg, "support": n_rows})
    records.append({"label": "weighted_avg", **weighted_avg, "support": n_rows})
    return metrics_df.select(explode_records(records), "accuracy")


def compute_probability_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute counts, accuracy, churned-class F1 and AUC per group of scored, labelled rows."""
    values_df = scored_df.select(*group_cols, LABEL, F.col(PROBABILITY).alias("value"))
    n = F.col("n")
    churned = F.col("churned")
    predicts_churn = F.col("value") > DECISION_THRESHOLD
    tp = total(F.when(predicts_churn, churned))
    n_predicted = total(F.when(predicts_churn, n))
    n_correct = F.sum(F.when(predicts_churn, churned).otherwise(n - churned))
    return (
        rank_values(values_df, group_cols, churned=is_churned())
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_test"),
            F.sum(churned).alias("n_churned"),
            _ratio_or_zero(n_correct, F.sum(n)).alias("accuracy"),
            _ratio_or_zero(2 * tp, n_predicted + F.sum(churned)).alias("f1"),
            rank_auc("churned").alias("auc"),
        )
    )


def compute_threshold_curve(df: DataFrame, score: Column) -> DataFrame:
    """Compute the confusion matrix and metrics using each distinct ``score`` as the threshold.

    Rows at or above the threshold are predicted to churn. Steps start at the highest threshold.
    """
    counts_df = df.groupBy(score.alias("threshold")).agg(
        F.lit(1).alias("steps"),
        F.count_if(is_churned()).alias("churned"),
        F.count_if(~is_churned()).alias("retained"),
    )
    cumulative_df = add_running_totals(
        counts_df, [], [F.desc("threshold")], ["steps", "churned", "retained"]
    )
    tp = F.col("churned_before") + F.col("churned")
    fp = F.col("retained_before") + F.col("retained")
    n_churned = F.col("churned_total")
    n_retained = F.col("retained_total")
    precision = safe_divide(tp, tp + fp)
    return cumulative_df.select(
        (F.col("steps_before") + 1).alias("step"),
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (n_churned - tp).alias("fn"),
        (n_retained - fp).alias("tn"),
        precision.alias("precision"),
        safe_divide(tp, n_churned).alias("recall"),
        safe_divide(fp, n_retained).alias("false_positive_rate"),
        safe_divide(precision, safe_divide(n_churned, n_churned + n_retained)).alias(
            "lift"
        ),
    )


def classification_report(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Evaluate the idle-days heuristic as a baseline for the trained model's report."""
    prediction = (F.col("days_since_last_login") > IDLE_DAYS).cast("int")
    return compute_class_metrics(model_frame(spark, source, as_of), prediction)


def score_threshold_curve(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute precision, recall and lift at each threshold of the idle-days-per-login heuristic."""
    idle_score = F.col("days_since_last_login") / (F.col("total_logins") + 1)
    return compute_threshold_curve(model_frame(spark, source, as_of), idle_score)
