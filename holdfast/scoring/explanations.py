"""Churn score explanations using exact SHAP values for the gradient-boosted trees.

Computes path-dependent TreeSHAP values (Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles", 2018). A leaf's contributions to the features on its path depend
only on which path conditions a customer satisfies. Contributions are therefore precomputed once
per leaf, and explaining a customer takes one lookup per leaf, with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from math import inf, prod
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast import DEFAULT_AS_OF
from holdfast.ml.features import fill_missing_features
from holdfast.ml.model import PROBABILITY, ChurnModel, load_model, read_tree_nodes
from holdfast.ml.training import ensure_trained_warehouse
from holdfast.plans.mart import get_mart_as_of


class PathCondition(NamedTuple):
    """A feature constraint on a decision path: ``low < value <= high`` and not in ``barred``.

    ``share`` is the fraction of training rows that pass the feature's splits along the path.
    """

    low: float = -inf
    high: float = inf
    barred: frozenset = frozenset()
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's log-odds contribution and its path conditions, keyed by feature index."""

    log_odds: float
    conditions: Mapping[int, PathCondition]

    @property
    def expected(self) -> float:
        """The leaf's mean log-odds contribution over the training rows."""
        return self.log_odds * prod(
            condition.share for condition in self.conditions.values()
        )

    def credits(self) -> np.ndarray:
        """Return SHAP values: one column per condition, one row per bitmask of conditions met.

        The values are integrals of low-degree polynomials, so Gauss-Legendre quadrature is exact.
        """
        n = len(self.conditions)
        cover_fractions = np.array(
            [condition.share for condition in self.conditions.values()]
        )
        deltas = (np.arange(2**n)[:, None] >> np.arange(n) & 1) - cover_fractions
        nodes, weights = np.polynomial.legendre.leggauss(n)
        factors = cover_fractions + (nodes[:, None, None] + 1) / 2 * deltas
        leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
        return (
            self.log_odds
            * deltas
            * np.tensordot(weights / 2, leave_one_out_products, axes=1)
        )


def _split_condition(
    condition: PathCondition, split: Row
) -> tuple[PathCondition, PathCondition]:
    """Apply a split to its feature's ``condition`` and return the left and right conditions."""
    low, high, excluded, _ = condition
    if split.numCategories < 0:
        (threshold,) = split.leftCategoriesOrThreshold
        return condition._replace(high=min(high, threshold)), condition._replace(
            low=max(low, threshold)
        )
    left = frozenset(split.leftCategoriesOrThreshold)
    right = frozenset(range(split.numCategories)) - left
    return condition._replace(barred=excluded | right), condition._replace(
        barred=excluded | left
    )


def iter_tree_leaves(
    nodes: Sequence[Row], tree_weights: Sequence[float]
) -> Iterator[Leaf]:
    """Yield the leaves of all trees, doubling values since Spark ML predicts half the log-odds."""
    nodes_by_id = {(node.treeID, node.id): node for node in nodes}
    stack = [(nodes_by_id[tree_id, 0], {}) for tree_id in range(len(tree_weights))]
    while stack:
        node, conditions = stack.pop()
        if node.leftChild < 0:
            yield Leaf(2 * tree_weights[node.treeID] * node.prediction, conditions)
            continue
        feature_index = node.split.featureIndex
        branches = _split_condition(
            conditions.get(feature_index, PathCondition()), node.split
        )
        for child_id, branch in zip(
            (node.leftChild, node.rightChild), branches, strict=True
        ):
            child = nodes_by_id[node.treeID, child_id]
            child_condition = branch._replace(
                share=branch.share * child.rawCount / node.rawCount
            )
            stack.append((child, conditions | {feature_index: child_condition}))


def compute_shap_values(
    leaves: Sequence[Leaf], features: Mapping[str, Column]
) -> Column:
    """Return a struct column with each feature's SHAP value, in log-odds."""
    # Use plain lists and arrays so executors only need NumPy to unpickle them.
    lookup_tables = [
        (
            [
                (index, c.low, c.high, [*c.barred])
                for index, c in leaf.conditions.items()
            ],
            leaf.credits().T.copy(),
        )
        for leaf in leaves
        if leaf.conditions
    ]

    @F.pandas_udf(", ".join(f"{name} double" for name in features))
    def look_up_shap_values(inputs: pd.DataFrame) -> pd.DataFrame:
        values = np.ascontiguousarray(inputs.to_numpy(dtype=float).T)
        shap_values = np.zeros_like(values)

        def meets_condition(
            index: int, low: float, high: float, excluded: list
        ) -> np.ndarray:
            in_range = (low < values[index]) & (values[index] <= high)
            return (
                in_range & ~np.isin(values[index], excluded) if excluded else in_range
            )

        for conditions, leaf_table in lookup_tables:
            bitmask = sum(
                meets_condition(*c) * (1 << bit) for bit, c in enumerate(conditions)
            )
            for (index, *_), contributions in zip(conditions, leaf_table, strict=True):
                shap_values[index] += contributions[bitmask]
        return pd.DataFrame(shap_values.T, columns=inputs.columns)

    return look_up_shap_values(
        F.struct(*(col.alias(name) for name, col in features.items()))
    )


def explain(model: ChurnModel, nodes: Sequence[Row], customers: DataFrame) -> DataFrame:
    """Return one row per customer and feature, with the highest SHAP value at ``position`` 1.

    A customer's contributions and ``base_log_odds`` sum to the log-odds of its churn probability.
    Categorical features, such as the plan, have a null ``value``.
    """
    leaves = list(iter_tree_leaves(nodes, model.trees.treeWeights))
    inputs = fill_missing_features(
        customers.select("customer_id", *model.features), model.features
    )
    shap_values = compute_shap_values(leaves, model.encoded_inputs())
    scored = model.score(inputs).withColumn("credits", shap_values)
    attributions = (
        F.struct(
            F.col("credits")[name].alias("contribution"),
            F.lit(name).alias("feature"),
            F.col(name).try_cast("double").alias("value"),
        )
        for name in model.features
    )
    ranked = F.posexplode(F.sort_array(F.array(*attributions), asc=False)).alias(
        "index", "reason"
    )
    return scored.select("customer_id", PROBABILITY, ranked).select(
        "customer_id",
        "reason.feature",
        "reason.value",
        "reason.contribution",
        (F.col("index") + 1).alias("position"),
        F.lit(sum(leaf.expected for leaf in leaves)).alias("base_log_odds"),
        PROBABILITY,
    )


def score_explanations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return feature contributions to each customer's churn log-odds, ranked highest first."""
    warehouse = ensure_trained_warehouse(spark, source, target, as_of)
    # Safe to collect: the row count is bounded by tree count and depth, not training data size.
    nodes = read_tree_nodes(spark, warehouse).collect()
    mart = get_mart_as_of(spark, source, warehouse, as_of)
    return explain(load_model(spark, warehouse), nodes, mart.rows)
