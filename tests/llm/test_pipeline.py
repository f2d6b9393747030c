import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.sources.files import Location
from holdfast.sources.inputs import open_table
from holdfast.sources.scratch import checkpoint_folder, job_folder, materialize
from holdfast.sources.tables import Table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, generate_text

CLEAN_IDS = set(range(60))
LOW_QUALITY_IDS = set(range(100, 122))
SIGNED_IDS = {200, 201, 202}
NEAR_DUPLICATE_IDS = {300, 301}
EXACT_DUPLICATE_IDS = {400, 401, 402}
CONTAMINATED_IDS = {500}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    signature, benchmark_text, base_text, duplicate_text = (
        generate_text(rng, n) for n in (60, 20, 200, 80)
    )
    texts = {n: generate_text(rng, 100) for n in CLEAN_IDS}
    texts |= {
        n: generate_text(rng, 100).replace(" ", "### ") for n in LOW_QUALITY_IDS
    } | {120: None, 121: "Too short"}
    texts |= {n: f"{generate_text(rng, 50)}\n{signature}" for n in SIGNED_IDS}
    texts |= {n: f"{base_text} {n}" for n in NEAR_DUPLICATE_IDS} | dict.fromkeys(
        EXACT_DUPLICATE_IDS, duplicate_text
    )
    texts |= {n: f"{generate_text(rng, 50)} {benchmark_text}" for n in CONTAMINATED_IDS}
    docs = make_df(
        spark,
        [(n, text, f"s{n % 3}") for n, text in texts.items()],
        "doc_id text source",
    )
    labels = [(n, int(n in CLEAN_IDS)) for n in CLEAN_IDS | LOW_QUALITY_IDS if n % 2]
    tables = {
        "documents": docs.withColumn("n_chars", F.length("text").cast("long")),
        "labels": make_df(spark, labels, "doc_id quality"),
        "benchmark": make_df(spark, [(1, benchmark_text)], "item_id text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_stages_remove_expected_documents_and_match_full_run(spark, folder):
    docs = original = open_table(spark, folder, "documents")
    *filters, (_, mix) = corpus_pipeline.STAGES
    remaining_ids = {row.doc_id for row in docs.collect()}
    for (_, stage), removed_ids in zip(
        filters, [LOW_QUALITY_IDS, {400, 401}, {301}, CONTAMINATED_IDS], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, folder)),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == original.dtypes
        assert_rows_equal(docs.select("doc_id"), [[n] for n in remaining_ids])

    shortened = docs.subtract(original).collect()
    assert {row.doc_id for row in shortened} == {200, 201}
    assert all(
        "\n" not in row.text and row.n_chars == len(row.text) for row in shortened
    )

    mixed = corpus_pipeline.run(spark, folder)
    assert_rows_equal(mixed, mix(spark, docs, folder).collect())
    counts = dict(mixed.groupBy("source").count().collect())
    assert counts["s0"] > 2 * counts["s1"] > 2 * counts["s2"] > 0


def test_interrupted_run_resumes_and_cleans_up_scratch_files(
    spark, folder, target, stop_before_publishing, monkeypatch
):
    def count_published_versions() -> list[int]:
        return [
            Table(spark, target, n).current()["number"]
            for n, _ in corpus_pipeline.STAGES
        ]

    job_folder(spark, target)
    scratch = Location(spark, checkpoint_folder(spark))
    initial_entries = scratch.children()
    with stop_before_publishing("decontamination"):
        corpus_pipeline.run(spark, folder, target)
    assert count_published_versions() == [1, 1, 1, 0, 0]
    sizes = corpus_pipeline.stage_sizes(spark, target).select("stage", "n_rows")
    assert_rows_equal(
        sizes, [("quality_rules", 69), ("line_dedup", 67), ("jaccard_join", 66)]
    )
    mixed = corpus_pipeline.run(spark, folder, target)
    assert (
        count_published_versions() == [1] * 5 and scratch.children() == initial_entries
    )
    assert_rows_equal(mixed, corpus_pipeline.run(spark, folder).collect())

    noop_stages = [
        (name, lambda spark, docs, _: docs) for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", noop_stages)
    corpus_pipeline.run(spark, folder, target, run_id="again")
    assert count_published_versions() == [2] * 5
