"""Jobs that run each corpus operator on a full table and return one row per document or page."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import OverlapConfig, flag_contamination
from holdfast.llm.documents import use_small_arrow_batches
from holdfast.llm.jaccard import link_near_duplicates
from holdfast.llm.language import identify_language, train_language_model
from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.mixing import MixConfig, plan_mix
from holdfast.llm.quality import COUNTS, score_quality, train_quality_model
from holdfast.llm.secret_samples import build_default_samples
from holdfast.llm.secret_scan import (
    RANDOM_TOKEN_RULE,
    RULES,
    find_secrets,
    train_randomness_model,
)
from holdfast.llm.shingles import SimilarityConfig
from holdfast.llm.site_templates import extract_main_text
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.toxicity import score_toxicity, train_toxicity_model
from holdfast.sources.inputs import open_table


def _read(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    use_small_arrow_batches(spark)
    return open_table(spark, source, table_name)


def _is_holdout(n_folds: int, fold: int) -> Column:
    """Flag a deterministic fold of ids to hold out for evaluation. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, removing site templates and other boilerplate."""
    pages = extract_main_text(_read(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def line_dedup(
    spark: SparkSession, source: str, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Count the frequently repeated lines dropped per document and hash the remaining text."""
    deduplicated = drop_repeated_lines(
        _read(spark, source, "documents"), min_documents, min_chars
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Locate credentials in each document using fixed patterns and a randomness model."""
    docs = _read(spark, source, "documents")
    scanned = find_secrets(docs, train_randomness_model(build_default_samples(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", parts)

    return scanned.select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        F.sha2(format_spans(filter_by_kind(*(rule.kind for rule in RULES))), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_TOKEN_RULE.kind),
    )


def benchmark_overlap(
    spark: SparkSession, source: str, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents that overlap a benchmark item and report the match location."""
    docs, benchmark = (
        _read(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark, overlap).select(
        "doc_id", "contaminated", "overlap_words", "item_id", "first_word", "last_word"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity probability, holding out 20% of ids from training."""
    docs = _read(spark, source, "documents")
    is_holdout = _is_holdout(5, 0)
    model = train_toxicity_model(
        docs, _read(spark, source, "labels").where(~is_holdout)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", is_holdout, "score", predicted)


def source_mix(
    spark: SparkSession,
    source: str,
    weights: Sequence[float] = MixConfig.weights,
    share: float = MixConfig.share,
    max_epochs: int = MixConfig.max_epochs,
    seed: int = MixConfig.seed,
) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of sources.

    `weights` are assigned round-robin to the sources, sorted by name.
    """
    plan = plan_mix(
        _read(spark, source, "documents"), MixConfig(weights, share, max_epochs, seed)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 3, min_percent: int = 90
) -> DataFrame:
    """Assign each document to a near-duplicate component, identified by its smallest id."""
    config = SimilarityConfig(shingle_words, min_percent)
    linked = link_near_duplicates(_read(spark, source, "documents"), config)
    return linked.select("doc_id", "n_shingles", "component_id")


def link_counts(
    spark: SparkSession, source: str, shingle_words: int = 3, min_percent: int = 90
) -> DataFrame:
    """Return each document's near-duplicate component and its number of direct matches."""
    config = SimilarityConfig(shingle_words, min_percent)
    linked = link_near_duplicates(
        _read(spark, source, "documents"), config, count_links=True
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def token_counts(
    spark: SparkSession, source: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than `limit` tokens.

    `tokenizer` is a file path and defaults to $TOKENIZER_DIR/byte_bpe_50k.json.
    """
    path = tokenizer or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    return count_tokens(_read(spark, source, "documents"), path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and tree model."""
    docs = _read(spark, source, "documents")
    model = train_quality_model(docs, _read(spark, source, "labels"))
    return score_quality(docs, model).select(
        "doc_id", *COUNTS, "base_failed", "kept", "score"
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 25% of ids from training."""
    docs = _read(spark, source, "documents")
    is_holdout = _is_holdout(4, 2)
    model = train_language_model(docs.where(~is_holdout))
    return identify_language(docs, model).select(
        "doc_id", is_holdout, "lang_pred", "score", "bits"
    )


JOBS = (
    page_texts,
    line_dedup,
    secret_scan,
    benchmark_overlap,
    toxicity_scores,
    source_mix,
    near_duplicates,
    link_counts,
    token_counts,
    quality_verdicts,
    language_id,
)
