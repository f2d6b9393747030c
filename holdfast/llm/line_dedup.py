"""Deduplicate lines shared by many documents, such as licences, signatures and quoted passages."""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    WHITE_SPACE,
    join_annotations,
    fingerprint,
    let,
    row_key,
    text_or_empty,
)
from holdfast.llm.joins import with_group_aggregates
from holdfast.sources.scratch import materialize


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII uses ``lower``, several times faster than ``translate``."""
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def find_repeated_lines(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return the row ``key`` and ``position`` of every line to drop. No text is shuffled."""
    line_hashes = materialize(
        docs.select(row_key().alias("key"), _split_lines().alias("lines"))
        .select("key", F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where(F.length("line") >= min_chars)
        .withColumn("line", fingerprint(_lower_ascii(F.col("line"))))
    )
    repeated_lines = with_group_aggregates(
        line_hashes,
        key=["line"],
        member=["key", "position"],
        having=F.col("documents") >= min_documents,
        documents=F.count_distinct("key.doc_id"),
        keeper=F.max("key.doc_id"),
    )
    is_retained = F.col("key.doc_id").eqNullSafe(F.col("keeper"))
    return repeated_lines.where(~is_retained).select("key", "position")


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A normalised line with at
    least ``min_chars`` code points that occurs under at least ``min_documents`` distinct ids is
    kept only under the largest id, with all its occurrences there. Other lines are unchanged.

    Null or empty text counts as one empty line, and text with all lines removed becomes empty.
    Rows that share an id count as one document. A row with a null id is not counted and never
    keeps a repeated line. All rows are preserved, including duplicates, and empty input gives
    empty output. Other columns pass through unchanged, including nulls, unless an added column has
    the same name.
    """
    dropped_positions = (
        find_repeated_lines(docs, min_documents, min_chars)
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )

    def rebuild_text(annotation: Column, lines: Column) -> Column:
        positions = F.coalesce(annotation["positions"], F.array().cast("array<int>"))
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.struct(
            F.concat_ws(
                "\n", F.transform(retained_positions, lambda i: lines[i])
            ).alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(positions).cast("long").alias("n_dropped"),
        )

    return join_annotations(
        docs,
        row_key(),
        dropped_positions,
        lambda annotation: let(_split_lines(), partial(rebuild_text, annotation)),
    )
