"""Features, label and balanced class weights for the churn model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.functions.labels import CHURNED, CLASSES, LABEL, RETAINED, is_labelled
from holdfast.functions.text import map_lookup
from holdfast.plans.mart import open_accounts, open_mart

# Mart columns used to train the churn model, in feature vector order.
MODEL_FEATURES = (
    "mrr",
    "customer_tenure_days",
    "total_tickets",
    "total_critical_tickets",
    "tickets_last_30d",
    "total_logins",
    "total_minutes",
    "avg_session_minutes",
    "distinct_features_used",
    "days_since_last_login",
)

# Row count per label.
ClassSizes = dict[int, int]


class MissingClassError(ValueError):
    """Raised when the training data lacks either churned or retained customers."""


def fill_missing_features(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Fill missing numeric feature values with 0."""
    return df.fillna(0, subset=[*features])


def build_training_frame(
    mart_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select the customer ID, zero-filled ``features`` and label from the mart's labelled rows."""
    labelled_df = mart_df.where(is_labelled()).select("customer_id", *features, LABEL)
    return fill_missing_features(labelled_df, features)


def get_class_sizes(df: DataFrame) -> ClassSizes:
    counts = df.agg(*(F.count_if(F.col(LABEL) == label) for label in CLASSES)).first()
    return dict(zip(CLASSES, counts, strict=True))


def require_both_classes(class_sizes: ClassSizes, operation: str) -> None:
    if not all(class_sizes.values()):
        raise MissingClassError(
            f"{operation} needs churned and retained customers, "
            f"but has {class_sizes[CHURNED]} churned and {class_sizes[RETAINED]} retained"
        )


def balanced_class_weight(class_sizes: ClassSizes) -> Column:
    """Return row weights with a mean of 1 that give each non-empty class equal total weight."""
    nonzero_sizes = {label: size for label, size in class_sizes.items() if size}
    n_rows = sum(nonzero_sizes.values())
    weights = {
        label: n_rows / (len(nonzero_sizes) * size)
        for label, size in nonzero_sizes.items()
    }
    return map_lookup(F.col(LABEL), weights).cast("double")


def model_frame(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the training table of labelled customers, with ordered features and no nulls."""
    return build_training_frame(open_mart(spark, source, as_of))


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Return each labelled customer's training weight, which corrects for class imbalance."""
    labelled_df = build_training_frame(open_accounts(spark, source), features=())
    class_sizes = get_class_sizes(labelled_df)
    class_rows = map_lookup(F.col(LABEL), class_sizes).cast("bigint")
    return labelled_df.withColumns(
        {"class_rows": class_rows, "weight": balanced_class_weight(class_sizes)}
    )
