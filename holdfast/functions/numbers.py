"""Ratios and aggregates that safely handle empty or constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bigint(value: int) -> Column:
    """Return a bigint literal; ``lit`` alone would infer the type from the value's magnitude."""
    return F.lit(value).cast("bigint")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null where ``denominator`` is 0."""
    return F.try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null where ``denominator`` is 0."""
    return safe_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Aggregate: the sum of the non-null values, 0 if there are none."""
    return coalesce_zero(F.sum(value))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: whether any two values differ. Avoids the floating-point error of a variance."""
    return F.min(value) < F.max(value)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation of non-null columns, null if either is constant.

    Spark's ``corr`` raises on a constant column when ANSI mode is on.
    """
    pearson = safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), clamp(pearson, -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
