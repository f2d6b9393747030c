"""Exploratory churn analysis of the mart, as individual report tables or a single job."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.analysis import profile
from holdfast.functions.numbers import bigint
from holdfast.operators.concurrency import map_concurrently
from holdfast.operators.reshape import union_by_name
from holdfast.plans.mart import (
    MART_SCHEMA,
    fct_customer_kpis,
    mart_table,
    open_accounts,
    open_mart,
)
from holdfast.sources.scratch import job_folder, materialize
from holdfast.sources.tables import publish

log = logging.getLogger(__name__)

# Mart columns that have a numeric type but are categorical.
EXCLUDED_NUMERIC_COLUMNS = ("churn_status", "used_financial_features_flag")


def get_numeric_features(mart_df: DataFrame) -> list[str]:
    """Return the names of the numeric features to analyse, selected by column type."""
    return profile.numeric_columns(mart_df, exclude=EXCLUDED_NUMERIC_COLUMNS)


REPORT_TABLES = {
    "column_profile": profile.profile_columns,
    "numeric_profile": lambda df: profile.profile_numeric_columns(
        df, get_numeric_features(df)
    ),
    "churn_distribution": lambda df: profile.value_counts(
        df, "churn_status", "n_customers"
    ),
    "plan_distribution": lambda df: profile.value_counts(df, "plan", "n_customers"),
    "churn_rate_by_plan": lambda df: profile.churn_rate_by(df, "plan"),
    "feature_histograms": lambda df: profile.histograms(df, get_numeric_features(df)),
    "feature_box_stats": lambda df: profile.box_stats(
        df, get_numeric_features(df), "churn_status"
    ),
}


def analysis_frame(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load the mart for analysis, excluding company names."""
    return open_mart(spark, source, as_of).drop("company_name")


def column_profile(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Profile the mart's shape, column types and null counts."""
    return REPORT_TABLES["column_profile"](analysis_frame(spark, source, as_of))


def numeric_profile(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute summary statistics and the share of zeros for each numeric feature in the mart."""
    return REPORT_TABLES["numeric_profile"](
        materialize(analysis_frame(spark, source, as_of))
    )


def churn_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count customers by churn label to show the class imbalance that training must handle."""
    return REPORT_TABLES["churn_distribution"](open_accounts(spark, source))


def plan_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count customers per canonical plan, ranked by descending count."""
    return REPORT_TABLES["plan_distribution"](open_accounts(spark, source))


def churn_rate_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Rank plans by the churn rate of their labelled customers."""
    return REPORT_TABLES["churn_rate_by_plan"](open_accounts(spark, source))


def feature_histograms(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute an equal-width histogram for each numeric feature in the mart."""
    return REPORT_TABLES["feature_histograms"](
        materialize(analysis_frame(spark, source, as_of))
    )


def feature_box_stats(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute exact box plot statistics for each numeric feature by churn status."""
    return REPORT_TABLES["feature_box_stats"](
        materialize(analysis_frame(spark, source, as_of))
    )


def feature_outliers(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the box plot outliers with their customer IDs."""
    mart_df = materialize(analysis_frame(spark, source, as_of))
    return profile.find_outliers(
        mart_df, get_numeric_features(mart_df), "churn_status", "customer_id"
    )


def approx_box_stats(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Approximate each numeric feature's quartiles by churn status, without sorting the mart."""
    mart_df = analysis_frame(spark, source, as_of)
    return profile.sketched_box_stats(
        mart_df, get_numeric_features(mart_df), "churn_status"
    )


def write_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the published mart's report tables to ``<warehouse>/reports`` and return row counts.

    If no mart is published, log a warning and build the reports from an empty mart, so that
    dashboards can be set up before the first build.
    """
    table = mart_table(spark, job_folder(spark, warehouse))
    if not table.exists():
        log.warning(
            "No mart is published at %s; reporting on an empty one", table.location
        )
    mart_df = table.read_or_empty(MART_SCHEMA).drop("company_name")
    shape_cols = {
        "mart_rows": bigint(mart_df.count()),
        "mart_columns": F.lit(len(mart_df.columns)),
    }
    features = get_numeric_features(mart_df)
    counts_df = profile.sorted_value_counts(mart_df, features, "churn_status")
    builders = REPORT_TABLES | {
        "numeric_profile": lambda df: profile.profile_numeric_columns(
            df, features, counts_df
        ),
        "feature_box_stats": lambda df: profile.box_stats(
            df, features, "churn_status", counts_df
        ),
    }

    def write_table(name: str) -> DataFrame:
        report_df = publish(builders[name](mart_df), f"{warehouse}/reports", name)
        return report_df.agg(
            F.lit(name).alias("report_table"), F.count("*").alias("n_rows")
        )

    return union_by_name(map_concurrently(spark, write_table, builders)).withColumns(
        shape_cols
    )


def churn_eda_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the mart, then write the report tables for all EDA summaries and plots."""
    target = job_folder(spark, target)
    fct_customer_kpis(spark, source, target, as_of)
    return write_report(spark, target)
