"""Exact Jaccard similarity self-join over word shingles, reduced to connected components.

1. Count corpus-wide shingle frequencies in a fixed-size table.
2. Index each distinct shingle set by its prefix signatures (see ``shingles``).
3. Treat sets that share a signature as candidates, without materializing the pairs. Sets are
   grouped by their most frequent signature, and groups are split into blocks of bounded size. Each
   pair of blocks (a tile) goes to one task, with only the members that are candidates of each
   other. The task compares them exactly and returns at most one edge per set.
4. In very large groups, start by comparing only the leading blocks with all others. This connects
   true near-duplicates in linear time, and later rounds compare only sets not yet connected.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm import packed, shingles
from holdfast.llm.components import connected_components
from holdfast.llm.documents import (
    join_annotations,
    row_key,
    apply_text_udf,
    valid_utf8_text,
)
from holdfast.llm.joins import (
    NUM_SALTS,
    BloomFilter,
    split_by_keys,
    with_group_aggregates,
)
from holdfast.llm.shingles import SimilarityConfig
from holdfast.operators.dedup import keep_first_per_key
from holdfast.operators.skew import get_shuffle_partitions
from holdfast.sources.scratch import materialize

# A set's weight is the larger of its size and its text length in 8-byte units. This minimum
# weight bounds the number of sets per block.
MIN_WEIGHT = 256
# The target block weight is half the average weight per task, clamped to this range.
BLOCK_WEIGHTS = (2**14, 2**18)
# Weight resolved per group in the first round; multiplied by ROUND_GROWTH_FACTOR each round.
FIRST_ROUND_WEIGHT = 2**20
ROUND_GROWTH_FACTOR = 16

# Signatures shared by more sets than this are salted and matched per group instead of per block.
HOT_SIGNATURE_THRESHOLD = 64

_SHARD_BITS = 14
_TOKENS_PER_FLUSH = 2**22
_ALL_PARTS = 2**62
_CONTENT_HASH_TYPE = "struct<low: long, high: long>"


def _frequency_levels(docs: DataFrame, config: SimilarityConfig) -> np.ndarray:
    """Return the document frequency of each shingle hash bucket, quantized to a level."""
    n_counters = 2**config.counter_bits
    shard_size = min(2**_SHARD_BITS, n_counters)

    def count_by_shard(buffer: list[np.ndarray]) -> pa.RecordBatch:
        counter_ids, counts = np.unique(np.concatenate(buffer), return_counts=True)
        shards, offsets = np.divmod(counter_ids, shard_size)
        starts = np.flatnonzero(packed.run_starts(shards))
        bounds = np.append(starts, len(counts)).astype(np.int32)
        return pa.record_batch(
            {
                "shard": shards[starts],
                "places": pa.ListArray.from_arrays(bounds, offsets.astype(np.int16)),
                "counts": pa.ListArray.from_arrays(bounds, counts.astype(np.int32)),
            }
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in packed.split_batches(batches):
            tokens = shingles.shingle_sets(batch["text"], config.shingle_words).tokens
            buffer.append((tokens & (n_counters - 1)).astype(np.int32))
            if sum(map(len, buffer)) > _TOKENS_PER_FLUSH:
                yield count_by_shard(buffer)
                buffer = []
        if buffer:
            yield count_by_shard(buffer)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for shard, offsets, counts in zip(*batch.columns, strict=True):
                if shard.as_py() not in totals:
                    totals[shard.as_py()] = np.zeros(shard_size, np.int64)
                totals[shard.as_py()][
                    offsets.values.to_numpy()
                ] += counts.values.to_numpy()
        for shard, counts in totals.items():
            levels = shingles.frequency_level(counts).tobytes()
            yield pa.record_batch({"shard": [shard], "levels": [levels]})

    shards = (
        docs.select(valid_utf8_text().alias("text"))
        .mapInArrow(count_shingles, "shard int, places array<short>, counts array<int>")
        .repartition("shard")
        .mapInArrow(merge_counts, "shard long, levels binary")
    )
    table = np.zeros((n_counters // shard_size, shard_size), np.uint8)
    for shard, levels in shards.collect():
        table[shard] = np.frombuffer(levels, np.uint8)
    return table.ravel()


def _build_index(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` with its set's ``size``, ``content``, ``prefix`` and ``weight``."""
    frequencies = shingles.Frequencies.of(_frequency_levels(docs, config), config)

    def index_texts(texts: pa.Array) -> pa.Array:
        sets = shingles.shingle_sets(texts, config.shingle_words)
        (hashes, bounds), max_match_sizes = shingles.compute_signatures(
            sets, frequencies, config
        )
        entries = pa.record_batch(
            {"signature": hashes.view(np.int64), "reach": max_match_sizes}
        )
        fields = {
            "size": sets.sizes,
            "content": pa.StructArray.from_arrays(sets.fingerprints(), ["low", "high"]),
            "prefix": pa.ListArray.from_arrays(
                bounds.astype(np.int32), entries.to_struct_array()
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    prefix_type = "array<struct<signature: long, reach: long>>"
    schema = f"size long, content {_CONTENT_HASH_TYPE}, prefix {prefix_type}"
    indexed = docs.select(
        "doc_id", "text", apply_text_udf(index_texts, schema).alias("set")
    )
    weight = F.greatest(
        "set.size", F.floor(F.octet_length("text") / 8), F.lit(MIN_WEIGHT)
    )
    return materialize(
        indexed.select(row_key().alias("key"), "set.*", weight.alias("weight"))
    )


def _exact_duplicate_edges(index: DataFrame) -> DataFrame:
    """Return an edge from each id to the smallest id with an identical shingle set."""
    ids = index.select("content", F.col("key.doc_id").alias("a"))
    has_duplicates = F.col("b") < F.col("last")
    aggs = {"b": F.min("a"), "last": F.max("a")}
    return with_group_aggregates(
        ids, ["content"], ["a"], has_duplicates, **aggs
    ).select("a", "b")


def _prune_rare_signatures(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the postings of rare signatures whose neighbour by size passes the length filter.

    Near-duplicates share many signatures. Signatures with the same members are rehashed to the
    same value so that they can be merged downstream.
    """
    window = Window.partitionBy("signature")
    prev_size, next_size = (
        F.lag("size", offset).over(window.orderBy("size")) for offset in (1, -1)
    )
    may_link = (100 * prev_size >= config.min_percent * F.col("size")) | (
        next_size <= F.col("reach")
    )
    member_aggs = (agg("member").over(window) for agg in (F.bit_xor, F.min, F.max))
    candidates = (
        postings.withColumn("may_link", may_link).where("may_link").drop("may_link")
    )
    return candidates.withColumn("signature", F.xxhash64(*member_aggs))


def _shared_signatures(index: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return postings for signatures shared by distinct sets, with one ``member`` per set.

    Nearly all signatures are rare and yield no candidates, so one shuffle of narrow rows prunes
    them. The rest can occur in any number of sets and are never collected into one partition.
    """
    index = index.withColumn("member", F.xxhash64("key"))
    distinct_sets = index.groupBy("content", "size").agg(
        F.min("member").alias("member"),
        F.min("key.doc_id").alias("node"),
        F.max("weight").alias("weight"),
    )
    postings = index.select("member", "size", F.inline("prefix"))
    is_rare = F.col("signature") % 2 == 0
    merged_postings = materialize(
        _prune_rare_signatures(postings.where(is_rare), config)
        .union(postings.where(~is_rare))
        .groupBy("signature", "member")
        .agg(F.max("reach").alias("reach"), F.count("*").alias("times"))
        .join(distinct_sets.drop("content"), "member")
    )
    aggs = {"crowd": F.count("*"), "hub": F.min("member")}
    return materialize(
        with_group_aggregates(
            merged_postings, ["signature"], ["member"], F.col("crowd") > 1, **aggs
        )
    )


def _assign_initial_groups(postings: DataFrame) -> DataFrame:
    """Return one row per member, assigned to a ``group`` with its most likely near-duplicates.

    Members are grouped by size bucket and by the smallest member of their most frequent signature.
    """
    members = postings.groupBy("member").agg(
        F.min("node").alias("node"),
        F.max("size").alias("size"),
        F.max("weight").alias("weight"),
        F.min(F.struct(-F.col("crowd"), "hub"))["hub"].alias("hub"),
    )
    size_bucket = F.floor(3 * F.log2("size") + F.pmod("hub", F.lit(64)) / 64)
    group = F.xxhash64("hub", size_bucket).alias("group")
    return members.select(
        "member", "node", "weight", group, F.lit(False).alias("connected")
    )


def _regroup_by_component(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Move each component of at least ``block_weight`` into its own group, marked ``connected``."""
    joined = members.join(components, "node", "left")
    joined = joined.withColumn("parent", F.coalesce("parent", "node"))
    joined = with_group_aggregates(
        joined, ["parent"], ["member"], together=F.sum("weight")
    )
    is_large = F.col("together") >= block_weight
    group = F.when(is_large, F.xxhash64("parent")).otherwise(F.col("group"))
    return joined.withColumns({"group": group, "connected": is_large}).select(
        members.columns
    )


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each group into ``parts`` blocks, identified by ``group`` and ``part``."""
    n_parts = F.ceil(F.sum("weight") / block_weight)
    blocks = with_group_aggregates(members, ["group"], ["member"], parts=n_parts)
    return blocks.withColumn("part", F.pmod("member", "parts"))


def _find_candidates(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return a row for each signature on which a member may have a match in ``other_group``.

    The candidate is in one of that group's parts from ``first`` to ``last``.
    """
    n_salts = F.least(
        F.ceil(F.col("crowd") / HOT_SIGNATURE_THRESHOLD), F.lit(NUM_SALTS)
    ).alias("salts")
    postings = postings.select("member", "signature", "size", "reach", "times", n_salts)
    block_postings = materialize(postings.join(blocks.drop("node", "weight"), "member"))
    part = F.col("part")
    is_unsalted = F.col("salts") == 1
    block_stats = (
        block_postings.groupBy(
            "signature",
            "salts",
            F.col("group").alias("other_group"),
            F.when(is_unsalted, part).otherwise(0).alias("first"),
            F.when(is_unsalted, part).otherwise(F.col("parts") - 1).alias("last"),
        )
        .agg(
            F.count("*").alias("n"),
            F.min("size").alias("least"),
            F.max("reach").alias("widest"),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .drop("salts")
    )
    is_self_match = (F.col("n") == 1) & part.between(F.col("first"), F.col("last"))
    is_redundant = (F.col("group") == F.col("other_group")) & (
        F.col("connected") | is_self_match
    )
    in_size_range = (F.col("least") <= F.col("reach")) & (
        F.col("size") <= F.col("widest")
    )
    salted = block_postings.withColumn("salt", F.pmod(F.xxhash64("member"), "salts"))
    return salted.join(block_stats, ["signature", "salt"]).where(
        in_size_range & ~is_redundant
    )


def _assign_tiles(
    candidates: DataFrame, leading_parts: int, config: SimilarityConfig
) -> DataFrame:
    """Assign each member to the tiles (block pairs) in which it has a candidate.

    A tile is created only if one of its blocks is among the first ``leading_parts`` of its group.
    """
    has_extended_prefix = (
        F.col("size") * config.min_percent >= 100 * shingles.EXTRA_PREFIX_MIN_SIZE
    )
    min_shared = F.when(has_extended_prefix, 1 + config.spare).otherwise(1)
    first = F.col("first")
    last = F.col("last")
    last_leading = F.lit(leading_parts - 1)
    max_part = F.when(F.col("part") <= last_leading, last).otherwise(
        F.least(last, last_leading)
    )
    block = F.struct("group", "part")
    other_block = F.struct(
        F.col("other_group").alias("group"), F.col("other_part").alias("part")
    )
    tile = F.sort_array(F.array(block, other_block))
    return (
        candidates.groupBy(
            "member", "size", "group", "part", "other_group", first, last
        )
        .agg(F.sum("times").alias("times"))
        .withColumn(
            "shared", F.sum("times").over(Window.partitionBy("member", "other_group"))
        )
        .where((F.col("shared") >= min_shared) & (first <= max_part))
        .withColumn("other_part", F.explode(F.sequence(first, max_part)))
        .select("member", tile.alias("tile"), (block > other_block).alias("right"))
        .distinct()
    )


def _build_tiles(docs: DataFrame, assignments: DataFrame, tag: Column) -> DataFrame:
    """Return one row per tile, collecting each member's side, ``tag`` and text into ``sets``."""
    member = F.col("member")
    texts = docs.select(
        F.xxhash64(row_key()).alias("member"), "doc_id", valid_utf8_text().alias("text")
    )
    return (
        BloomFilter(assignments, member)
        .screen(texts, member)
        .join(assignments.hint("shuffle_hash"), "member")
        .groupBy("tile")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("right", tag.alias("tag"), "text"))
            ).alias("sets"),
            F.sum(F.octet_length("text")).alias("bytes"),
        )
        .drop("tile")
    )


def _unpack_tiles(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[tuple[pa.Array, list[tuple[slice, shingles.Sets, int]]]]:
    """Yield tiles in chunks: all tags, plus each tile's slice, shingle sets and left-side size."""
    for batch in batches:
        for chunk in packed.slice_by_weight(
            batch["bytes"].to_numpy(), packed.BATCH_BYTES
        ):
            tiles = batch["sets"][chunk]
            bounds = packed.bounds_from_counts(pc.list_value_length(tiles).to_numpy())
            is_right, tags, texts = tiles.flatten().flatten()
            sets = shingles.shingle_sets(texts, config.shingle_words)
            n_left = packed.segment_sums(
                ~is_right.to_numpy(zero_copy_only=False), bounds
            )
            ranges = zip(bounds[:-1], bounds[1:], n_left, strict=True)
            yield tags, [
                (slice(a, b), sets.part(a, b), n)
                for a, b, n in ranges
                if n and b - a > 1
            ]


def _verified_edges(
    docs: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the texts assigned to each tile and return a spanning forest of its matches."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tiles in _unpack_tiles(batches, config):
            root = np.arange(len(ids))
            for span, sets, n_left in tiles:
                root[span] = span.start + shingles.find_tile_components(
                    sets, n_left, config.min_percent
                )
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.record_batch({"a": ids.take(linked), "b": ids.take(root[linked])})

    return _build_tiles(docs, assignments, F.col("doc_id").cast("long")).mapInArrow(
        find_edges, "a long, b long"
    )


def _filter_linkable(index: DataFrame) -> DataFrame:
    return index.where((F.col("size") > 0) & F.col("key.doc_id").isNotNull())


def _count_links(
    docs: DataFrame, index: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``n_links`` for each linkable ``key``, deduplicating sets before comparing them.

    Each pair of sets is compared in only one tile, so per-tile counts can be summed.
    """

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tags, tiles in _unpack_tiles(batches, config):
            content_hashes, copies = tags.flatten()
            copies = copies.to_numpy()
            counts = np.zeros(len(tags), np.int64)
            for span, sets, n_left in tiles:
                counts[span] = shingles.count_linked_copies(
                    sets, n_left, config.min_percent, copies[span]
                )
            yield pa.record_batch({"content": content_hashes, "n": counts})

    index = _filter_linkable(index)
    distinct_docs = index.select("content", "key", F.lit(1).alias("n")).distinct()
    distinct_sets = distinct_docs.groupBy("content").agg(
        F.min(F.xxhash64("key")).alias("member"), F.count("*").alias("copies")
    )
    postings = _shared_signatures(index, config)
    blocks = materialize(
        _assign_blocks(materialize(_assign_initial_groups(postings)), BLOCK_WEIGHTS[1])
    )
    assignments = _assign_tiles(
        _find_candidates(postings, blocks), _ALL_PARTS, config
    ).join(distinct_sets, "member")
    tiles = _build_tiles(docs, materialize(assignments), F.struct("content", "copies"))
    match_counts = tiles.mapInArrow(
        count_matches, f"content {_CONTENT_HASH_TYPE}, n long"
    )
    partial_counts = materialize(
        distinct_docs.unionByName(match_counts, allowMissingColumns=True)
    )
    totals = with_group_aggregates(
        partial_counts, ["content"], ["key"], n_links=F.sum("n") - 1
    )
    return totals.where(F.col("key").isNotNull()).select("key", "n_links")


def _find_components(
    docs: DataFrame, index: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each non-root id (``node``) to the smallest id in its component (``parent``)."""
    index = _filter_linkable(index)
    edges = _exact_duplicate_edges(index)
    postings = _shared_signatures(index, config)
    members = materialize(_assign_initial_groups(postings))
    (total_weight,) = members.agg(F.sum("weight")).first()
    block_weight = int(
        np.clip(
            (total_weight or 0) // (2 * get_shuffle_partitions(docs)), *BLOCK_WEIGHTS
        )
    )
    for round_number in count():
        leading_parts = (
            max(FIRST_ROUND_WEIGHT // block_weight, 1)
            * ROUND_GROWTH_FACTOR**round_number
        )
        blocks = materialize(_assign_blocks(members, block_weight))
        assignments = materialize(
            _assign_tiles(_find_candidates(postings, blocks), leading_parts, config)
        )
        components = connected_components(
            edges.union(_verified_edges(docs, assignments, config))
        )
        # Members of the leading blocks have now been compared with all their candidates.
        remaining = blocks.where(F.col("part") >= leading_parts).select(members.columns)
        if remaining.isEmpty():
            return components
        edges = components.toDF("a", "b")
        members = materialize(
            _regroup_by_component(remaining, components, block_weight)
        )


def link_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle; a text that is null or has no words has no shingles and is never linked.
    The similarity threshold is inclusive. Rows that share an id share a component. Rows with a null
    id are never linked and get a null component. All rows are preserved, including duplicates, and
    empty input gives empty output. Other columns pass through, including nulls, unless an added
    column has the same name.

    ``count_links`` also adds ``n_links``, the exact number of other documents directly linked to
    each one; rows with the same id and text count as one document. Pairs are not materialized, but
    all blocks of a group must be compared, so the cost is quadratic in its distinct texts.
    """
    index = _build_index(docs, config)
    components = _find_components(docs, index, config)
    set_sizes = index.select("key", "size").distinct()
    with_id = set_sizes.where("key.doc_id IS NOT NULL")
    without_id = set_sizes.where("key.doc_id IS NULL")
    annotations = with_id.join(components, F.col("key.doc_id") == F.col("node"), "left")
    if count_links:
        annotations = annotations.join(_count_links(docs, index, config), "key", "left")

    def build_fields(row: Column) -> Column:
        fields = {
            "n_shingles": row["size"],
            "component_id": F.coalesce(row["parent"], "doc_id"),
        }
        if count_links:
            fields["n_links"] = F.coalesce(row["n_links"], F.lit(0))
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return join_annotations(
        docs,
        row_key(),
        annotations.unionByName(without_id, allowMissingColumns=True),
        build_fields,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`link_near_duplicates` component, unchanged.

    Rows with a null id are kept. Rows with the same id and text are deduplicated, keeping the one
    that sorts first when cast to a string.
    """
    index = _build_index(docs, config)
    key_counts = index.groupBy("key").count()
    non_roots = _find_components(docs, index, config)
    join_cond = F.col("key.doc_id") == F.col("node")
    duplicate_keys = (
        key_counts.where("count > 1")
        .join(non_roots, join_cond, "left_anti")
        .select("key")
    )
    non_root_keys = key_counts.join(non_roots, join_cond, "left_semi").select("key")
    duplicates, _ = split_by_keys(docs, row_key(), duplicate_keys)
    _, unique_docs = split_by_keys(docs, row_key(), non_root_keys.union(duplicate_keys))
    duplicates = duplicates.select(row_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = keep_first_per_key(
        duplicates, ["key"], [F.col("row").cast("string")]
    )
    return unique_docs.union(deduplicated.select("row.*"))
