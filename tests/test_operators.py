"""Tests for generic operators against brute-force references, covering ties, nulls and skew."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.operators import dedup, ranking, sampling, skew
from holdfast.operators.concurrency import run_concurrently
from holdfast.operators.reshape import add_change_type, melt, update_where
from tests.comparing import assert_rows_equal, pairwise_auc, physical_plan


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing and auto-broadcast so small inputs span multiple tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def keyed(spark):
    return spark.range(600).select(F.format_string("k%d", "id").alias("key"), "id")


def test_keep_first_per_key_sorts_nulls_first_and_keeps_null_keys(spark):
    rows = [("a", 2), ("a", None), ("b", 3), ("b", 3), (None, 5), (None, 4)]
    deduped_df = dedup.keep_first_per_key(
        spark.createDataFrame(rows, "k string, v int"), ["k"], ["v"]
    )
    assert_rows_equal(deduped_df, [("a", None), ("b", 3), (None, 4)])


def test_subtract_rows_spreads_remaining_duplicates_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(dedup, "COPIES_PER_CHUNK", 7)
    df = spark.createDataFrame(
        [("a", None)] * 100 + [("b", 1), ("c", 2)], "k string, v int"
    )
    remaining_df = dedup.subtract_rows(df, df.distinct().where("k <> 'c'"))
    assert_rows_equal(remaining_df, [("a", None)] * 99 + [("c", 2)])
    assert (
        remaining_df.where("k = 'a'").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_quantiles_and_auc_are_exact_across_range_partitions(spark, many_tasks):
    rng = random.Random(1)
    groups = {
        "tied": [
            (rng.choice([0.0, 0.0, rng.random()]), rng.random() < 0.3)
            for _ in range(500)
        ],
        "pair": [(-1.0, True), (4.0, False)],
        "lone": [(3.0, True)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = spark.createDataFrame(rows, "g string, value double, hit boolean")
    grouped = ranking.rank_values(df, ["g"], hits=F.col("hit")).groupBy("g")
    expected = []
    for name, group_rows in groups.items():
        values, labels = zip(*group_rows, strict=True)
        p90 = sorted(values)[math.ceil(Fraction(9, 10) * len(values)) - 1]
        expected.append(
            (name, np.quantile(values, 0.75), p90, pairwise_auc(values, labels))
        )
    agg_exprs = [
        ranking.interpolated_quantile(0.75),
        ranking.discrete_quantile(9, 10),
        ranking.rank_auc("hits"),
    ]
    assert_rows_equal(grouped.agg(*agg_exprs), expected)


def test_running_totals_support_descending_order(spark, many_tasks):
    totals_df = ranking.add_running_totals(spark.range(200), [], [F.desc("id")], ["id"])
    assert_rows_equal(
        totals_df, [(n, sum(range(n + 1, 200)), sum(range(200))) for n in range(200)]
    )


@pytest.mark.parametrize("bits", [2, sampling.BUCKET_BITS])
@pytest.mark.parametrize("size", [0, 1, 250, 600, 601])
def test_sample_has_exact_requested_size(keyed, monkeypatch, size, bits):
    monkeypatch.setattr(sampling, "BUCKET_BITS", bits)
    assert keyed.where(sampling.in_sample(keyed, "key", size, seed=1)).count() == min(
        size, 600
    )


def test_sample_depends_on_seed_but_not_partitioning(keyed):
    def sample_ids(df, seed):
        return {
            row.id
            for row in df.where(sampling.in_sample(df, "key", 200, seed)).collect()
        }

    sample = sample_ids(keyed, 1)
    assert sample == sample_ids(
        keyed.repartition(5).sortWithinPartitions(F.desc("id")), 1
    )
    assert len(sample & sample_ids(keyed, 2)) < 100
    assert 250 < np.mean(list(sample)) < 350


def test_every_repeat_is_a_permutation_of_all_rows(keyed, monkeypatch, many_tasks):
    monkeypatch.setattr(sampling, "BUCKET_BITS", 3)
    rows = sampling.generate_permutations(
        keyed, "key", ["id"], repeats=2, seed=1
    ).collect()
    permutations = [
        {row.id: row.donor.id for row in rows if row.repeat == n} for n in (1, 2)
    ]
    assert len(rows) == 1200 and permutations[0] != permutations[1]
    for permutation in permutations:
        assert sorted(permutation) == sorted(permutation.values()) == list(range(600))
        assert (
            abs(np.corrcoef(list(permutation), list(permutation.values()))[0, 1]) < 0.15
        )


@settings(database=None, deadline=None)
@given(st.integers(0, 10**12), st.integers(1, 10**12))
def test_proportional_allocation_rounds_positive_class_half_up(n_retained, n_churned):
    n_rows = n_retained + n_churned
    sample_size = -(-n_rows // 5)
    expected_churned = (2 * sample_size * n_churned + n_rows) // (2 * n_rows)
    allocation = sampling.allocate_proportionally(
        {0: n_retained, 1: n_churned}, Fraction(1, 5)
    )
    assert allocation == {0: sample_size - expected_churned, 1: expected_churned}


def test_even_group_sizes_assigns_remainder_to_first_groups():
    assert sampling.even_group_sizes(13, 5) == [3, 3, 3, 2, 2]


@pytest.fixture
def skewed(spark):
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id END")
    return spark.range(0, 3000, 1, 8).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, many_tasks, how):
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS found")
    expected = skewed.join(lookup_df, "key", how).collect()
    assert_rows_equal(skew.salted_join(skewed, lookup_df, ["key"], how), expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, many_tasks):
    joined_df = skew.salted_join(skewed, spark.range(3000).toDF("key"), ["key"], "left")
    partition_sizes = Counter(
        pid for key, pid in joined_df.select("key", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 3000 / 3


def test_salted_join_rejects_full_join_to_avoid_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(
    "exceeded", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"]
)
def test_lookup_join_broadcasts_only_within_size_limits(
    skewed, monkeypatch, many_tasks, exceeded
):
    if exceeded:
        monkeypatch.setattr(skew, exceeded, 10)
    lookup_df = skewed.groupBy("key").count()
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], "left")
    assert ("Broadcast" in physical_plan(joined_df)) == (exceeded is None)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", "left").collect())


def test_find_duplicate_rows_returns_all_rows_sharing_a_key(spark):
    rows = [("a", 1), ("a", 1), ("b", 1), ("c", None), ("c", 2)]
    duplicates_df = dedup.find_duplicate_rows(
        spark.createDataFrame(rows, "k string, v int"), ["k"]
    )
    assert_rows_equal(duplicates_df, [row for row in rows if row[0] != "b"])


def test_melt_drops_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("b", 2, 0.5)], "k string, x int, y double"
    )
    expected = [("a", "x", 1.0), ("b", "x", 2.0), ("b", "y", 0.5)]
    assert_rows_equal(melt(df, ["x", "y"], ["k"]), expected)


def test_update_where_skips_rows_with_null_condition(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "n int, v string")
    updated_df = update_where(df, F.col("n") > 1, "v", F.lit("new"))
    assert_rows_equal(updated_df, [(1, "a"), (2, "new"), (None, "c")])


def test_add_change_type_uses_null_safe_equality(spark):
    before_df = spark.createDataFrame([(1, None), (2, None)], "k int, v string")
    after_df = spark.createDataFrame(
        [(1, None), (2, "x"), (3, None)], "k int, v string"
    )
    expected = [(1, None, "unchanged"), (2, "x", "updated"), (3, None, "inserted")]
    assert_rows_equal(add_change_type(after_df, before_df, "k"), expected)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
