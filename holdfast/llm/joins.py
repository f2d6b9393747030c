"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import unused_column_name
from holdfast.sources.scratch import materialize

NUM_SALTS = 1024


def with_group_aggregates(
    df: DataFrame,
    key: Sequence[str],
    member: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function would process each group in a single task. Instead, rows are salted by their
    ``member`` columns, and each group's aggregates are replicated only to the salts it contains.
    Rows with null keys are dropped. ``df`` is read twice.
    """
    salted = df.withColumn("salt", F.pmod(F.hash(*member), F.lit(NUM_SALTS)))
    groups = salted.groupBy(*key).agg(
        F.collect_set("salt").alias("salt"),
        *(v.alias(name) for name, v in aggregates.items()),
    )
    filtered = groups if having is None else groups.where(having)
    return salted.join(
        filtered.withColumn("salt", F.explode("salt")), [*key, "salt"]
    ).drop("salt")


class BloomFilter:
    """A Bloom filter over 64-bit hashes, used to discard unmatched rows before a join.

    The size is fixed at ``2 ** slot_bits`` slots of 64 bits. There are no false negatives; a
    saturated filter only lets more false positives through to the join.
    """

    # A hash's low bits select its slot. The six bits at each offset select one bit in that slot.
    PLACES = (34, 40, 46, 52)
    SLOTS_PER_ROW = 64

    def __init__(self, df: DataFrame, hash_col: Column, slot_bits: int = 19):
        self.slots = 2**slot_bits
        self.table = df.groupBy(self._slot(hash_col).alias("slot")).agg(
            F.bit_or(self._bits(hash_col)).alias("bits")
        )

    def _slot(self, hash_col: Column) -> Column:
        return hash_col.bitwiseAND(self.slots - 1)

    def _bits(self, hash_col: Column) -> Column:
        mask, one = F.lit(0), F.lit(1).cast("long")
        for shift in self.PLACES:
            position = F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, position))
        return mask

    def screen(
        self, df: DataFrame, hash_col: Column, keep_matches: bool = True
    ) -> DataFrame:
        """Return possible matches, or the other rows if not ``keep_matches``, without a shuffle."""

        def locate_slot(slot: Column) -> tuple[Column, Column]:
            return F.floor(slot / self.SLOTS_PER_ROW), (slot % self.SLOTS_PER_ROW).cast(
                "int"
            )

        # Packing slots into arrays uses an eighth of the memory of one row per slot.
        row, offset = locate_slot(F.col("slot"))
        slot_map = F.map_from_entries(F.collect_list(F.struct(offset, "bits"))).alias(
            "filled"
        )
        offsets = F.sequence(F.lit(0), F.lit(self.SLOTS_PER_ROW - 1))
        slots = F.transform(offsets, lambda i: F.coalesce(F.col("filled")[i], F.lit(0)))
        table = self.table.groupBy(row.alias("row")).agg(slot_map)
        table = table.select(
            F.struct("row", slots.alias("slots")).alias(name := unused_column_name(df))
        )

        row, offset = locate_slot(self._slot(hash_col))
        entry, mask = F.col(name), self._bits(hash_col)
        is_match = (row == entry["row"]) & (
            mask.bitwiseAND(entry["slots"][offset]) == mask
        )
        return df.join(
            F.broadcast(table), is_match, "left_semi" if keep_matches else "left_anti"
        )

    def for_arrays(self):
        """Return the membership test as a function on unsigned NumPy arrays, for use in a task."""
        table, shifts = self.table.toArrow(), self.PLACES
        slots = np.zeros(self.slots, np.uint64)
        slots[table["slot"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            bits = slots[hashes.view(np.int64) & (len(slots) - 1)]
            found = np.ones(len(hashes), np.uint64)
            for shift in shifts:
                found &= bits >> ((hashes >> shift) & 63)
            return found.astype(bool)

        return might_contain


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is in the single-column ``keys_df`` and all other rows.

    Only rows that pass a Bloom filter of those keys are shuffled, so removing a few documents from
    a corpus does not shuffle the rest.
    """
    keys_df = materialize(keys_df.toDF(name := unused_column_name(df)))
    bloom = BloomFilter(keys_df, F.xxhash64(name))
    key_hash = F.xxhash64(key)

    def join_candidates(how: str) -> DataFrame:
        return bloom.screen(df, key_hash).join(
            keys_df.hint("shuffle_hash"), key == F.col(name), how
        )

    return join_candidates("left_semi"), bloom.screen(df, key_hash, False).union(
        join_candidates("left_anti")
    )
