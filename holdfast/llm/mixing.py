"""Mix sources to target weights using full epochs plus a quality-weighted sample.

Each source gets a target word count and is repeated for as many full epochs as fit. The remainder
is sampled without replacement using the Efraimidis-Spirakis algorithm: each document gets an
exponential key divided by its quality, and documents are selected in key order until the budget
is exhausted. Only built-in Spark functions are used, and no text is shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    WORD,
    let,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from holdfast.operators.ranking import add_running_totals
from holdfast.operators.skew import lookup_join
from holdfast.sources.scratch import materialize

MIN_QUALITY = 0.01

# Keys are bucketed on a log scale. No bucket is expected to hold over 0.3% of a source's keys.
BUCKETS_PER_LOG_UNIT = 128


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights (unlisted sources get zero), or is a sequence assigned
    round-robin to sources in code point order, nulls last. The total budget is ``share`` of all
    words. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not all(
            0 <= number < math.inf for number in (*weights, self.share, self.max_epochs)
        ):
            raise ValueError(
                "Weights, share and max_epochs must be finite and not negative"
            )
        if not any(weights):
            raise ValueError("At least one weight must be above zero")


def prose_quality() -> Column:
    """Return a cheap quality score up to 1 that penalises duplicate lines and markup symbols."""
    text = text_or_empty()
    unique_ratio = let(
        F.split(text, "\n"),
        lambda lines: F.size(F.array_distinct(lines)) / F.size(lines),
    )
    symbol_ratio = F.regexp_count(text, F.lit("[#*$%&|<>]")) / (
        F.octet_length(text) + 1
    )
    return unique_ratio / (1 + 50 * symbol_ratio)


def _sampling_entry(quality: Column | None, seed: int) -> Column:
    """Build a document's ``source``, ``size`` and ``key``. The source is a struct so nulls join."""
    weight = (prose_quality() if quality is None else quality).cast("double")
    weight = F.least(
        F.greatest(F.nanvl(weight, F.lit(0.0)), F.lit(MIN_QUALITY)), F.lit(1e100)
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52
    return F.struct(
        F.struct(F.col("source").alias("name")).alias("source"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
        (-F.log(uniform) / weight).alias("key"),
    )


def _key_bucket(key: Column) -> Column:
    return F.floor(BUCKETS_PER_LOG_UNIT * F.log(key))


def _with_source_weights(sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        cases = (
            F.when(name.eqNullSafe(source), float(w)) for source, w in weights.items()
        )
        return sizes.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = add_running_totals(
        sizes.withColumn("n", F.lit(1)), [], [name.asc_nulls_last()], ["n"]
    )
    index = (F.col("n_before") % len(weights)).cast("int")
    return ranked.select(
        *sizes.columns, F.lit([float(w) for w in weights])[index].alias("weight")
    )


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to rows of ``source`` and ``source_size``.

    Uses water-filling: all uncapped sources get the same number of words per unit of weight. That
    level is raised until no further source reaches its cap, which takes a few one-row aggregates.
    """
    sources = materialize(_with_source_weights(sizes, config.weights))
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = config.share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                *sizes.columns, F.least(cap, weight * level).alias("target")
            )
        level = next_level


def _compute_budgets(entries: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``target``, full ``epochs`` and sampling cutoff.

    Prefix sums are computed in two stages so that no task sorts a whole source: first over the key
    bucket totals, then over the keys of the one bucket in which the budget is exhausted.
    """
    size, remainder = F.col("size"), F.col("rest")

    def sum_preceding(*order_cols: str) -> Column:
        return (
            F.sum(size).over(Window.partitionBy("source").orderBy(*order_cols)) - size
        )

    entries = entries.withColumn("range", _key_bucket(F.col("key")))
    buckets = materialize(
        entries.groupBy("source", "range").agg(F.sum(size).alias("size"))
    )
    targets = (
        compute_source_targets(
            buckets.groupBy("source").agg(F.sum(size).alias("source_size")), config
        )
        .withColumn(
            "epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    cutoff_buckets = (
        buckets.withColumn("before", sum_preceding("range"))
        .join(targets, "source")
        .withColumn("rest", remainder - F.col("before"))
        .where((remainder >= 0) & (remainder < size))
        .select("source", "range", "rest")
    )
    cutoffs = (
        lookup_join(entries, materialize(cutoff_buckets), ["source", "range"], "inner")
        .groupBy("source", "range", "rest", "key")
        .agg(F.sum(size).alias("size"))
        .withColumn("left_out", sum_preceding("key") + size / 2 >= remainder)
        .groupBy("source", F.col("range").alias("stop_range"))
        .agg(F.min(F.when(F.col("left_out"), F.col("key"))).alias("stop_key"))
    )
    return materialize(targets.drop("rest").join(cutoffs, "source", "left"))


def _apply_budgets(df: DataFrame, entry: Column, budgets: DataFrame) -> DataFrame:
    df = df.withColumn(entry_col := unused_column_name(df), entry)
    df = df.withColumn(source_col := unused_column_name(df), F.col(entry_col)["source"])
    budget_col = unused_column_name(df)
    lookup = budgets.select(
        F.col("source").alias(source_col), F.struct("*").alias(budget_col)
    )
    size = F.col(entry_col)["size"]
    key = F.col(entry_col)["key"]
    budget = F.col(budget_col)
    is_sampled = F.coalesce(
        key < budget["stop_key"], _key_bucket(key) <= budget["stop_range"]
    )
    copies = F.when(size == 0, 0).otherwise(
        budget["epochs"] + F.when(is_sampled, 1).otherwise(0)
    )
    plan_fields = F.struct(
        size.alias("size"),
        budget["source_size"].alias("source_size"),
        budget["target"].alias("target"),
        (copies * size).alias("taken"),
        copies.alias("copies"),
    )
    joined = lookup_join(df, lookup, [source_col], "left")
    return with_struct_fields(joined, plan_fields).drop(
        entry_col, source_col, budget_col
    )


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Add ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    ``quality`` is a per-document weight, by default :func:`prose_quality`; nulls and lower values
    are clamped to ``MIN_QUALITY``. Texts are never truncated: the document at the cutoff is
    selected if over half of it fits, so a source misses its target by at most half a document.

    Null is treated as a separate source. Texts without words get zero copies. Keys depend only on
    the seed, id and text, so results are deterministic; rows that tie on them are selected or
    skipped together as one document. All rows are preserved, including duplicates, and empty input
    gives empty output. Other columns pass through unchanged, including nulls, unless an added
    column has the same name.
    """
    entry = _sampling_entry(quality, config.seed)
    entries = materialize(docs.select(entry.alias("draw")).select("draw.*"))
    return _apply_budgets(docs, entry, _compute_budgets(entries, config))


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Repeat each document according to :func:`plan_mix`, adding a 1-based ``epoch`` column."""
    weight = (prose_quality() if quality is None else quality).alias("weight")
    weighted_docs = docs.select(
        "doc_id", "text", "source", weight, F.struct("*").alias("row")
    )
    plan = plan_mix(weighted_docs, config, F.col("weight"))
    epochs = F.when(
        F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int"))
    )
    copies = plan.select("row", F.explode(epochs).alias("epoch"))
    row_with_epoch = F.col("row").withField("epoch", F.col("epoch"))
    return copies.select(row_with_epoch.alias("row")).select("row.*")
