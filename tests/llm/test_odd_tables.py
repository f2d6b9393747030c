"""Contract tests for every operator and stage on empty tables, edge-case rows and extra columns."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from holdfast.llm.decontamination import flag_contamination
from holdfast.llm.jaccard import link_near_duplicates
from holdfast.llm.language import identify_language, train_language_model
from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.mixing import plan_mix
from holdfast.llm.quality import score_quality, train_quality_model
from holdfast.llm.secret_samples import build_default_samples
from holdfast.llm.secret_scan import find_secrets, train_randomness_model
from holdfast.llm.site_templates import extract_main_text
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.toxicity import score_toxicity, train_toxicity_model
from holdfast.sources.inputs import open_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, tokenizer_path

# Operators keyed by one of their output columns. Each takes the documents and a table reader.
OPERATORS = {
    "text": lambda docs, _: extract_main_text(docs),
    "n_dropped": lambda docs, _: drop_repeated_lines(docs),
    "secrets": lambda docs, _: find_secrets(
        docs, train_randomness_model(build_default_samples(docs))
    ),
    "contaminated": lambda docs, read: flag_contamination(docs, read("benchmark")),
    "score": lambda docs, read: score_toxicity(
        docs, train_toxicity_model(docs, read("labels"))
    ),
    "taken": lambda docs, _: plan_mix(docs),
    "n_shingles": lambda docs, _: link_near_duplicates(docs),
    "n_tokens": lambda docs, _: count_tokens(docs, tokenizer_path("byte_bpe_50k.json")),
    "kept": lambda docs, read: score_quality(
        docs, train_quality_model(docs, read("labels"))
    ),
    "lang_pred": lambda docs, _: identify_language(docs, train_language_model(docs)),
}
ANNOTATION_COLUMNS = [name for name in OPERATORS if name != "text"]
INTERNAL_COLUMN_NAMES = [
    *"_work0 _WORK1 key row salt _salt slot node parent member label digest host weight".split(),
    *"count line position seed range draw quality toxic subtrees _position".split(),
    "dotted.name",
    "spaced name",
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 40) for _ in range(12)),
        generate_text(rng, 300_000),
    ]
    metadata_values = [None, "", "http://a.example/"]
    rows = [
        (n, text, *rng.choices(metadata_values, k=3), text)
        for n, text in enumerate(texts)
    ]
    rows += [rows[-2], rows[-2], (None, *rows[-3][1:]), (0, *rows[-4][1:]), (None,) * 6]
    docs = make_df(spark, rows, "doc_id text lang source url html")
    # Deliberately invalid UTF-8 bytes.
    invalid_utf8 = F.expr("string(x'61FFE280')")
    malformed = docs.limit(1).withColumns({"text": invalid_utf8, "html": invalid_utf8})
    labels = [(None, 1, 1), (1, None, None), (14, 1, 0), (14, 0, 1)]
    extra_cols = {
        name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *ANNOTATION_COLUMNS]
    }
    tables = {
        "documents": docs.union(malformed).withColumns(
            extra_cols | {"tags": F.expr("map('a', 1)")}
        ),
        "labels": make_df(spark, labels, "doc_id quality toxic"),
        "benchmark": make_df(
            spark, [(None, texts[15]), *enumerate(EDGE_CASE_TEXTS)], "item_id text"
        ),
    }
    folders = {kind: tmp_path_factory.mktemp(kind) for kind in ("odd", "empty")}
    for name, table in tables.items():
        table.write.parquet(str(folders["odd"] / f"{name}.parquet"))
        table.limit(0).write.parquet(str(folders["empty"] / f"{name}.parquet"))
    return folders


def check_operator(spark, folder, finding):
    read = partial(open_table, spark, folder)
    docs = read("documents")
    result = OPERATORS[finding](docs, read)
    assert len(set(result.columns)) == len(result.columns)
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = result.collect()
    preserved_cols = ["doc_id", "lang", "source", "url", "tags", *INTERNAL_COLUMN_NAMES]
    assert all(row[finding] not in (None, "mine") for row in rows)
    assert_rows_equal(
        map(itemgetter(*preserved_cols), rows),
        map(itemgetter(*preserved_cols), docs.collect()),
    )


def check_stage(spark, folder, name):
    docs = open_table(spark, folder, "documents")
    result = dict(STAGES)[name](spark, docs, folder).drop("epoch")
    assert result.dtypes == docs.dtypes
    input_rows = docs.collect()
    output_rows = result.collect()
    assert bool(output_rows) == bool(input_rows) and all(
        row in input_rows for row in output_rows
    )


CHECKS = dict.fromkeys(OPERATORS, check_operator) | dict.fromkeys(
    dict(STAGES), check_stage
)


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected checks concurrently, since each one alone leaves most cores idle."""
    selected = [
        t.callspec.params for t in request.session.items if t.parent is request.node
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(CHECKS[name], spark, str(folders[tables]), name)
            for name, tables in ((p["name"], p["tables"]) for p in selected)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", CHECKS)
def test_preserves_rows_and_extra_columns(outcomes, name, tables):
    outcomes[name, tables].result()
