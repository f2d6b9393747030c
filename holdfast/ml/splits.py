"""Stratified holdout and k-fold splits with exact class sizes.

Split membership is an expression over the customer id and label, so the train and test sets are
filters on the same table and need no shuffle or copy.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.labels import LABEL
from holdfast.functions.text import map_lookup
from holdfast.ml.features import ClassSizes, get_class_sizes, build_training_frame
from holdfast.operators.sampling import (
    assign_random_groups,
    even_group_sizes,
    allocate_proportionally,
)
from holdfast.plans.mart import open_accounts
from holdfast.sources.scratch import materialize

TRAIN, TEST = "train", "test"

# Fraction of labelled customers held out for testing, and the seed used to sample them.
TEST_FRACTION = Fraction(1, 5)
SPLIT_SEED = 42


class Examples(NamedTuple):
    """A labelled DataFrame and its row count per class."""

    rows: DataFrame
    sizes: ClassSizes

    @classmethod
    def of(cls, df: DataFrame) -> "Examples":
        return cls(df, get_class_sizes(df))

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())


class TrainTestSplit(NamedTuple):
    """Train and test sets, and the predicate that selects the test rows."""

    train: Examples
    test: Examples
    is_test: Column

    @property
    def part(self) -> Column:
        return F.when(self.is_test, TEST).otherwise(TRAIN)


def _split(
    examples: Examples, is_test: Column, test_sizes: ClassSizes
) -> TrainTestSplit:
    train_sizes = {
        label: size - test_sizes[label] for label, size in examples.sizes.items()
    }
    train = Examples(examples.rows.where(~is_test), train_sizes)
    return TrainTestSplit(
        train, Examples(examples.rows.where(is_test), test_sizes), is_test
    )


def hold_out(
    examples: Examples, fraction: Fraction = TEST_FRACTION, seed: int = SPLIT_SEED
) -> TrainTestSplit:
    """Hold out ``fraction`` of the examples (rounded up) as a test set, stratified by class."""
    test_sizes = allocate_proportionally(examples.sizes, fraction)
    group_sizes = {label: [size] for label, size in test_sizes.items()}
    group_id = assign_random_groups(
        examples.rows, "customer_id", F.col(LABEL), group_sizes, seed
    )
    return _split(examples, group_id == 0, test_sizes)


def stratified_kfold_splits(
    examples: Examples, n_folds: int, seed: int = SPLIT_SEED
) -> list[TrainTestSplit]:
    """Return one stratified split per fold, with each example in exactly one test set."""
    fold_sizes = {
        label: even_group_sizes(size, n_folds) for label, size in examples.sizes.items()
    }
    fold_id = assign_random_groups(
        examples.rows, "customer_id", F.col(LABEL), fold_sizes, seed
    )
    return [
        _split(
            examples,
            fold_id == fold,
            {label: sizes[fold] for label, sizes in fold_sizes.items()},
        )
        for fold in range(n_folds)
    ]


def stratified_split(
    spark: SparkSession, source: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split labelled customers 80/20 into train and test sets, stratified by churn label."""
    labelled_df = materialize(
        build_training_frame(open_accounts(spark, source), features=())
    )
    split = hold_out(Examples.of(labelled_df), seed=seed)
    class_test_rows = map_lookup(F.col(LABEL), split.test.sizes).cast("bigint")
    return labelled_df.withColumns(
        {"split": split.part, "class_test_rows": class_test_rows}
    )
