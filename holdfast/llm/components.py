"""Connected components via alternating large-star/small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.joins import with_group_aggregates
from holdfast.operators.reshape import explode_records
from holdfast.sources.scratch import materialize


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    node, parent = F.col("node"), F.col("parent")
    return edges_df.select(
        explode_records(
            [{"node": node, "other": parent}, {"node": parent, "other": node}]
        )
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, ["node"], ["other"], least=F.min(F.least("node", "other"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges_df)).where(
        F.col("other") > F.col("node")
    )
    return larger_df.select(
        F.col("other").alias("node"), F.col("least").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours_df = _with_min_neighbour(edges_df.withColumnRenamed("parent", "other"))
    child = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return neighbours_df.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    is_violation = ((F.min("other") < F.col("node")) & (F.count("*") > 1)).alias(
        "misplaced"
    )
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(is_violation)
        .where("misplaced")
        .isEmpty()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``a``-``b`` to its component's minimum node, as ``parent``.

    The minimum node itself gets no row. The number of iterations is logarithmic in the longest
    path, and each one is materialized to the checkpoint directory. Node degree is not limited.
    """
    parents_df = edges_df.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    parents_df = materialize(parents_df.distinct())
    while not _is_star_forest(parents_df):
        parents_df = materialize(_small_star(_large_star(parents_df)))
    return parents_df
