"""The churn label: 1 for churned, 0 for retained. Any other value is treated as unlabelled."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numbers import percent

LABEL = "churn_status"
RETAINED, CHURNED = CLASSES = (0, 1)


def is_labelled() -> Column:
    return F.col(LABEL).isin(*CLASSES)


def is_churned() -> Column:
    """Return whether a customer is labelled as churned; false rather than null if unlabelled."""
    return F.col(LABEL).eqNullSafe(CHURNED)


def churn_rate() -> Column:
    """Aggregate: the percentage of labelled customers that churned; null if none is labelled."""
    return percent(F.count_if(is_churned()), F.count_if(is_labelled()))
