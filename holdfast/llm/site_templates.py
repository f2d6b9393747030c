"""Extract article text from web pages by removing per-site template boilerplate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from holdfast.functions.numbers import total
from holdfast.llm import packed
from holdfast.llm.documents import unused_column_name
from holdfast.llm.markup import Page
from holdfast.operators.skew import HOT_KEY_SHARE, frequent_keys, lookup_join
from holdfast.sources.scratch import materialize

MIN_SHARE = 0.5
MIN_PAGES = 3
MIN_PAGES_IN_ARTICLE = 8
MIN_ORIGINALS = 8

# An article line found on at least WIDESPREAD_HOSTS hosts is boilerplate only on hosts that use it
# WIDESPREAD_RATIO times as often as the rest. Elsewhere it is content, e.g. a quotation or licence.
WIDESPREAD_HOSTS = 4
WIDESPREAD_RATIO = 10.0

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

# Sentinel subtree added to every page, so that its count equals the host's page count.
_EVERY_PAGE = 0

_SKETCH_SIZE = 32
_SUBTREE = pa.struct(
    {"subtree": pa.int64(), "phrase": pa.bool_(), "furniture": pa.bool_()}
)


def _host() -> Column:
    return F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit(""))


def _html() -> Column:
    return F.make_valid_utf8(F.coalesce("html", F.lit("")))


def _page_hash() -> Column:
    return F.xxhash64(_host(), _html())


def _minhash_sketch(text: bytes) -> np.ndarray:
    """Return a bottom-k MinHash sketch of 24-byte shingles. Near-duplicates share most hashes."""
    padded = text.ljust(24)
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    shingles = packed.combine_hashes(
        packed.combine_hashes(windows[:-16], windows[8:-8]), windows[16:]
    )
    return np.unique(packed.mix64(shingles))[:_SKETCH_SIZE].astype(np.int64)


def _extract_outlines(pages: DataFrame) -> DataFrame:
    """Extract the ``subtrees``, article hash and article sketch of each page with a ``host``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed.split_batches(batches):
            articles, subtrees = [], []
            for page in map(Page, batch["text"].to_pylist()):
                articles.append(page.main_text().encode())
                subtrees.append([(_EVERY_PAGE, False, False), *page.outline()])
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "page": batch["page"],
                    "article": [
                        xxh3_64_intdigest(article) >> 1 for article in articles
                    ],
                    "sketch": pa.array(
                        map(_minhash_sketch, articles), pa.list_(pa.int64())
                    ),
                    "subtrees": pa.array(subtrees, pa.list_(_SUBTREE)),
                }
            )

    schema = (
        "host string, page long, article long, sketch array<long>, "
        "subtrees array<struct<subtree: long, phrase: boolean, furniture: boolean>>"
    )
    return materialize(
        pages.select(
            _host().alias("host"), _page_hash().alias("page"), _html().alias("text")
        )
        .where(F.col("host").isNotNull())
        .mapInArrow(parse_batches, schema)
    )


def _find_original_articles(outlines: DataFrame) -> DataFrame:
    """Find articles that share less than half of their sketch with others on the same host."""
    return (
        outlines.select(
            "host", "article", F.size("sketch").alias("size"), F.explode("sketch")
        )
        .groupBy("host", "col")
        .agg(
            *(F.min(c).alias(c) for c in ("article", "size")),
            F.max("article").alias("last"),
        )
        .where(F.col("article") == F.col("last"))
        .groupBy("host", "article", "size")
        .count()
        .where(2 * F.col("count") > F.col("size"))
        .select("host", "article", F.lit(True).alias("original"))
    )


def _subtree_counts(outlines: DataFrame) -> DataFrame:
    """Count distinct articles (``n``) and original articles per ``host`` and ``subtree``.

    Each page is shuffled once, as plain hash arrays, for both the join with its ``original`` flag
    and deduplication by article. Hot keys use a broadcast join and map-side aggregation instead.
    """
    join_keys = ["host", "article"]

    def get_hashes(is_phrase: bool) -> Column:
        return F.filter("subtrees", lambda entry: entry["phrase"] == is_phrase)[
            "subtree"
        ]

    def deduplicate_by_article(df: DataFrame) -> DataFrame:
        is_original_non_phrase = F.col("original") & (
            F.col("pos") >= F.col("n_phrases")
        )
        return (
            df.select("*", F.posexplode("hashes").alias("pos", "subtree"))
            .groupBy(*join_keys, "subtree")
            .agg(F.bool_or(is_original_non_phrase).alias("telling"))
        )

    pages = outlines.select(
        *join_keys,
        F.size(get_hashes(is_phrase=True)).alias("n_phrases"),
        F.concat(get_hashes(is_phrase=True), get_hashes(is_phrase=False)).alias(
            "hashes"
        ),
    )
    originals = materialize(_find_original_articles(outlines))
    is_hot = frequent_keys(outlines, join_keys, HOT_KEY_SHARE)
    regular_pages = pages.where(~is_hot).join(
        originals.hint("shuffle_hash"), join_keys, "left"
    )
    skewed_pages = pages.where(is_hot).join(
        F.broadcast(originals.where(is_hot)), join_keys, "left"
    )
    return (
        deduplicate_by_article(regular_pages)
        .unionByName(deduplicate_by_article(skewed_pages))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("n"), F.count_if("telling").alias("n_originals"))
    )


def _select_templates(
    outlines: DataFrame,
    min_share: float = MIN_SHARE,
    min_pages: int = MIN_PAGES,
    min_pages_in_article: int = MIN_PAGES_IN_ARTICLE,
    min_originals: int = MIN_ORIGINALS,
) -> DataFrame:
    n = F.col("n")
    n_pages = F.col("n_pages")
    subtree = F.col("subtree")
    # Keep rare subtrees only if they are inside an article, since those feed the cross-host counts.
    is_relevant = (n >= min_pages) | (subtree < 0) | (subtree == _EVERY_PAGE)
    counts = materialize(_subtree_counts(outlines).where(is_relevant))
    hosts = counts.where(subtree == _EVERY_PAGE).select("host", n.alias("n_pages"))
    (total_pages,) = hosts.agg(total(n_pages)).first()
    cross_host_counts = materialize(
        counts.where(subtree < 0)
        .groupBy("subtree")
        .agg(
            F.count("*").alias("n_hosts"),
            F.sum(n).alias("n_anywhere"),
            F.max(n).alias("most"),
        )
        .where(
            (F.col("n_hosts") >= WIDESPREAD_HOSTS) & (F.col("most") >= min_originals)
        )
        .select("subtree", "n_anywhere")
    )
    n_on_other_hosts = F.coalesce("n_anywhere", n) - n
    is_host_specific = (
        n / n_pages * (total_pages - n_pages) >= WIDESPREAD_RATIO * n_on_other_hosts
    )
    candidates = counts.where(
        (n >= F.when(subtree < 0, min_pages_in_article).otherwise(min_pages))
        & (subtree != _EVERY_PAGE)
    )
    candidates = lookup_join(candidates, hosts, ["host"], "inner")
    return (
        lookup_join(candidates, cross_host_counts, ["subtree"], "left")
        .where(
            (n >= min_share * n_pages)
            | ((F.col("n_originals") >= min_originals) & is_host_specific)
        )
        .select("host", "subtree")
    )


def learn_templates(
    pages: DataFrame,
    min_share: float = MIN_SHARE,
    min_pages: int = MIN_PAGES,
    min_pages_in_article: int = MIN_PAGES_IN_ARTICLE,
    min_originals: int = MIN_ORIGINALS,
) -> DataFrame:
    """Learn templates from ``url`` and ``html``, returning one row per ``host`` and ``subtree``.

    A template subtree must appear on at least ``min_pages`` of the host's pages, or on
    ``min_pages_in_article`` if it is inside an ``<article>``, where authors also repeat content.
    Pages with the same article count once. It must also appear on either ``min_share`` of the pages
    or, regardless of host size, ``min_originals`` pages with mostly unique text. Near-duplicates
    are not originals, so their shared paragraphs do not qualify under that last rule. Neither do
    standalone phrases that unrelated articles share by chance, such as the heading "Summary", or
    ``<article>`` lines that are about as common in other hosts' articles.
    """
    return _select_templates(
        _extract_outlines(pages),
        min_share,
        min_pages,
        min_pages_in_article,
        min_originals,
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add ``text``: the blocks of the page's article in order, one per line.

    The host's template subtrees are removed first. By default they are learned from ``pages`` as
    in :func:`learn_templates`. Templates miss boilerplate that varies between pages, such as
    adverts and comments, so that is then detected from its markup. Character references are
    decoded, and whitespace within a block is collapsed to a single space.

    Null or empty ``html`` gives empty text. A page whose ``url`` is null or has no host has no
    template. All rows are preserved, including duplicates, and empty input gives empty output.
    Other columns pass through unchanged, including nulls, unless an output column has the same name.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array, template: pa.Array) -> pa.Array:
        def extract_chunk(chunk: slice) -> pa.Array:
            rows = zip(
                html[chunk].to_pylist(), template[chunk].to_pylist(), strict=True
            )
            return pa.array(
                [Page(page).main_text(set(hashes or ())) for page, hashes in rows]
            )

        return pa.concat_arrays(
            [extract_chunk(chunk) for chunk in packed.slice_by_bytes(html)]
        )

    outlines = _extract_outlines(pages)
    templates = materialize(
        _select_templates(outlines) if templates is None else templates
    )
    page_subtrees = outlines.select("host", "page", F.inline("subtrees")).where(
        ~F.col("furniture")
    )
    keyed_pages = pages.withColumn(key_col := unused_column_name(pages), _page_hash())
    subtrees_col = unused_column_name(keyed_pages)
    lookup = materialize(
        lookup_join(page_subtrees, templates, ["host", "subtree"], "left_semi")
        .groupBy(F.col("page").alias(key_col))
        .agg(F.collect_set("subtree").alias(subtrees_col))
    )
    joined = lookup_join(keyed_pages, lookup, [key_col], "left")
    text = main_text.asNondeterministic()(_html(), subtrees_col)
    return joined.withColumn("text", text).drop(key_col, subtrees_col)
