"""Customer churn risk scoring, with reports for account managers and finance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.labels import is_churned
from holdfast.functions.numbers import total
from holdfast.functions.risk import BAND_NAMES, risk_columns
from holdfast.ml.model import PROBABILITY, ChurnModel, load_model
from holdfast.ml.training import ensure_trained_warehouse
from holdfast.operators.ranking import top_n_per_group
from holdfast.operators.reshape import explode_records
from holdfast.plans.mart import DatedMart, get_mart_as_of, read_published_mart
from holdfast.sources.tables import Table

SCORES = "customer_scores"


def assess_risk(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Add the churn probability, percentage label, risk band and recommended action to ``df``."""
    return model.score(df).withColumns(risk_columns(F.col(PROBABILITY)))


def publish_scores(model: ChurnModel, mart: DatedMart, warehouse: str) -> DataFrame:
    """Overwrite the scores partition for the mart's date, recording model and mart lineage."""
    scores = assess_risk(model, mart.rows).select(
        F.lit(mart.as_of).alias("as_of"),
        F.lit(model.name).alias("model"),
        "customer_id",
        "plan",
        "mrr",
        PROBABILITY,
        "churn_pct",
        "risk_band",
        "recommended_action",
    )
    table = Table(scores.sparkSession, warehouse, SCORES)
    lineage = {mart.as_of.isoformat(): {"mart": mart.version, "vintage": model.vintage}}
    table.replace_partitions(scores, "as_of", [mart.as_of], **lineage)
    return table.read_partitions([mart.as_of]).drop("as_of", "model")


def score_portfolio(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score the published mart with the saved model, overwriting the scores for the mart's date."""
    return publish_scores(
        load_model(spark, warehouse), read_published_mart(spark, warehouse), warehouse
    )


def load_model_and_mart(
    spark: SparkSession, source: str, target: str | None, as_of: date
) -> tuple[ChurnModel, DataFrame]:
    """Return the active model under ``target`` and the mart rows for ``source`` and ``as_of``."""
    warehouse = ensure_trained_warehouse(spark, source, target, as_of)
    return (
        load_model(spark, warehouse),
        get_mart_as_of(spark, source, warehouse, as_of).rows,
    )


def revenue_by_band(scored: DataFrame) -> DataFrame:
    """Aggregate customer counts and revenue by plan and risk band, including empty bands."""
    mrr = F.col("mrr")
    probability = F.col(PROBABILITY)

    def build_band_aggregates(band: str) -> dict:
        in_band = F.col("risk_band") == band
        return {
            "risk_band": band,
            "n_customers": F.count_if(in_band),
            "band_mrr": total(F.when(in_band, mrr)),
            "weighted_mrr": total(F.when(in_band, mrr * probability)),
            "mean_probability": F.avg(F.when(in_band, probability)),
        }

    return scored.groupBy("plan").agg(
        explode_records(map(build_band_aggregates, BAND_NAMES)),
        F.count("*").alias("plan_customers"),
        total(mrr).alias("plan_mrr"),
    )


def build_worklist(model: ChurnModel, mart: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` non-churned, paying customers per plan by revenue at risk.

    Staging produces at most four plans, which bounds the broadcast size.
    """
    paying_customers = mart.where(~is_churned() & (F.col("mrr") > 0))
    plan_counts = paying_customers.groupBy("plan").agg(
        F.count("*").alias("n_candidates")
    )
    weighted_mrr = (F.col("mrr") * F.col(PROBABILITY)).alias("weighted_mrr")
    scored = model.score(paying_customers).select(
        "plan", "customer_id", "mrr", PROBABILITY, weighted_mrr
    )
    return (
        top_n_per_group(scored, ["plan"], [F.desc("weighted_mrr"), "customer_id"], size)
        .withColumns(risk_columns(F.col(PROBABILITY)))
        .join(F.broadcast(plan_counts), "plan")
        .select(
            "plan",
            "position",
            "customer_id",
            "mrr",
            PROBABILITY,
            "weighted_mrr",
            "risk_band",
            "recommended_action",
            "n_candidates",
        )
    )


def portfolio_scoring(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish a churn probability, risk band and recommended action for every customer."""
    warehouse = ensure_trained_warehouse(spark, source, target, as_of)
    mart = get_mart_as_of(spark, source, warehouse, as_of)
    return publish_scores(load_model(spark, warehouse), mart, warehouse)


def revenue_at_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate the recurring revenue of non-churned customers by plan and predicted risk band."""
    model, mart = load_model_and_mart(spark, source, target, as_of)
    return revenue_by_band(assess_risk(model, mart.where(~is_churned())))


def retention_worklist(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    size: int = 100,
) -> DataFrame:
    """Return the accounts to contact first per plan, ranked by revenue times churn probability."""
    return build_worklist(*load_model_and_mart(spark, source, target, as_of), size)
