"""Shared Spark helpers for reading text columns, annotating documents and sampling."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.packed import BATCH_BYTES, slice_by_bytes
from holdfast.operators.skew import salted_join
from holdfast.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a size is already configured.

    With Spark's 64 MB default, every running task holds several times that much off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(8 * 2**20))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with replacement characters for malformed UTF-8, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible at cluster scale."""
    return F.unhex(F.md5(text))


def row_key() -> Column:
    """Return a join key of id and text hash, which distinguishes texts that share an id.

    The key is a struct, so it also matches when the id is null.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("digest"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used inside an array function."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(name for n in count() if (name := f"_work{n}") not in existing)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_annotations(
    docs: DataFrame,
    key: Column,
    annotations: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` and add the struct fields from ``build_fields``.

    ``build_fields`` receives the matching annotation row as a struct, or null if there is none.

    ``annotations`` must have one row per ``key``. It is materialized first so that the join reads
    directly from two shuffles and adaptive execution can split skewed keys. Texts are never sorted,
    and are shuffled only if used downstream.
    """
    keyed = docs.withColumn(key_col := unused_column_name(docs), key)
    annotation_col = unused_column_name(keyed)
    lookup = materialize(annotations).select(
        F.col("key").alias(key_col), F.struct("*").alias(annotation_col)
    )
    joined = keyed.join(lookup.hint("shuffle_hash"), key_col, "left")
    return with_struct_fields(joined, build_fields(F.col(annotation_col))).drop(
        key_col, annotation_col
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the text column in Arrow arrays of about ``batch_bytes`` bytes."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_by_bytes(texts, batch_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-run it for a filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        valid_utf8_text()
    )


def _with_label(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join ``docs`` by id to the 0/1 values in ``label_col`` of ``labels``, as ``label``.

    Null ids and labels never match. If an id has conflicting labels, 1 takes precedence.
    """
    valid_labels = labels.where(F.col(label_col).isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    return salted_join(docs, labels_by_id, ["doc_id"], "inner")


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for a training sample of whole texts.

    Distinct texts are selected in hash order until either limit is reached, so the sample is
    independent of partitioning and duplicates count once. Texts larger than a tenth of
    ``max_bytes`` are excluded because they would dominate the sample.
    """

    max_rows: int
    max_bytes: int

    def draw(
        self, docs: DataFrame, labels: DataFrame | None = None, label_col: str = ""
    ) -> DataFrame:
        """Sample documents, returning ``digest``, ``text`` and ``label``.

        If ``labels`` is given, only labelled documents are eligible.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        texts = texts.withColumn("digest", F.xxhash64("text"))
        text_sizes = texts.select(
            "doc_id", "digest", F.octet_length("text").alias("bytes")
        )
        if labels is None:
            text_sizes = text_sizes.withColumn("label", F.lit(0))
        else:
            text_sizes = _with_label(text_sizes, labels, label_col)
        sampled_digests = (
            text_sizes.groupBy("digest")
            .agg(F.max("bytes").alias("bytes"), F.max("label").alias("label"))
            .where(F.col("bytes") <= self.max_bytes // 10)
            .orderBy("digest")
            .limit(self.max_rows)
            .withColumn("bytes", F.sum("bytes").over(Window.orderBy("digest")))
            .where(F.col("bytes") <= self.max_bytes)
        )
        sample = texts.join(F.broadcast(sampled_digests), "digest")
        return sample.select("digest", "text", "label").distinct()
