"""Build a training mix from raw documents: filter, deduplicate, decontaminate and sample.

Each stage takes a session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Null text is treated as empty, other columns may be null or have any name, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.cli import main
from holdfast.functions.numbers import total
from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.documents import use_small_arrow_batches
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.mixing import mix_sources
from holdfast.llm.quality import drop_low_quality, train_quality_model
from holdfast.llm.shingles import SimilarityConfig
from holdfast.operators.reshape import union_by_name
from holdfast.sources.inputs import open_table
from holdfast.sources.scratch import job_folder, tidy_scratch
from holdfast.sources.tables import Table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The tree model is trained on the labelled subset of ``docs``. Duplicates get the same result.
    """
    use_small_arrow_batches(spark)
    return drop_low_quality(
        docs, train_quality_model(docs, open_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each line in one document.

    Updates ``n_chars`` and drops documents left blank. Documents that lose no lines are unchanged.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    row = F.col("row")
    text = F.col("text")
    is_unchanged = F.col("n_dropped") == 0
    updated = row.withField("text", text)
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = drop_repeated_lines(packed_df).where(is_unchanged | text.rlike(r"\S"))
    return deduped_df.select(
        F.when(is_unchanged, row).otherwise(updated).alias("row")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and deduplicate identical rows."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def remove_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text quotes a benchmark item."""
    use_small_arrow_batches(spark)
    return drop_contaminated(docs, open_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with weights 5, 2 and 1, returning one row per copy, numbered by ``epoch``."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotations),
    ("source_mixing", mix_to_weights),
]


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, run_id: str = ""
) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet and reading it back.

    Results are written under ``target``, which defaults to the checkpoint directory. A stage's
    temporary files are removed once its result is written. A rerun on the same target resumes after
    the last completed stage. A different ``sf_dir`` or ``run_id`` (e.g. when the documents have
    changed) restarts from the first stage.
    """
    output_dir = job_folder(spark, target)
    docs = open_table(spark, sf_dir, "documents")
    lineage = [str(sf_dir), run_id]
    for name, stage in STAGES:
        stage_table = Table(spark, output_dir, name)
        if stage_table.notes.get("made_from") != lineage:
            with tidy_scratch(spark):
                stage_table.replace(stage(spark, docs, sf_dir), made_from=lineage)
        docs = stage_table.read()
        lineage = stage_table.current()["folders"]
    return docs


def stage_sizes(spark: SparkSession, target: str) -> DataFrame:
    """Return row and text byte counts for each completed stage of the latest run on ``target``."""
    size_dfs, lineage = [], None
    for position, (name, _) in enumerate(STAGES, start=1):
        stage_table = Table(spark, target, name)
        if lineage and stage_table.notes.get("made_from") != lineage:
            break
        stage_cols = F.lit(position).alias("position"), F.lit(name).alias("stage")
        size_aggs = F.count("*").alias("n_rows"), total(F.octet_length("text")).alias(
            "n_bytes"
        )
        size_dfs.append(stage_table.read().agg(*stage_cols, *size_aggs))
        lineage = stage_table.current()["folders"]
    return union_by_name(size_dfs)


if __name__ == "__main__":
    main(jobs=(run, stage_sizes))
