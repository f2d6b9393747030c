"""Z-score scaling by population stddev, since Spark ML's scaler only supports sample stddev."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import is_non_constant


class ScalingStats(NamedTuple):
    mean: float | None
    stddev: float


def compute_scaling_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalingStats]:
    """Compute each column's mean and population standard deviation (exactly 0 if constant)."""
    agg_exprs = (
        F.struct(
            F.avg(name),
            F.when(is_non_constant(name), F.stddev_pop(name)).otherwise(0.0),
        )
        for name in columns
    )
    return dict(
        zip(columns, map(ScalingStats._make, df.agg(*agg_exprs).first()), strict=True)
    )


def standardise_features(scaling_stats: Mapping[str, ScalingStats]) -> Column:
    """Return an array of z-scores in ``scaling_stats`` order. Constant features map to 0."""
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in scaling_stats.items()
    )
    return F.array(*z_scores)
