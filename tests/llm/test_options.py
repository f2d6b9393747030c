"""Tests for the command-line options of the corpus jobs."""

import math

import pytest

from holdfast.cli import main
from holdfast.llm.jobs import JOBS
from holdfast.llm.mixing import MixConfig
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("options")
    docs = [(1, "shared\none two three", "a"), (2, "shared\nfour five six", "b")]
    make_df(spark, docs, "doc_id text source").write.parquet(
        str(folder / "documents.parquet")
    )
    benchmark = make_df(spark, [(1, "one two three")], "item_id text")
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "command, finding, expected",
    [
        ("line_dedup --min-documents 2 --min-chars 6", "n_dropped", [1, 0]),
        ("source_mix --weights 0 1 --share 5 --max-epochs 4", "copies", [0, 4]),
        (
            "benchmark_overlap --min-item-words 3 --masks 111",
            "contaminated",
            [True, False],
        ),
    ],
)
def test_cli_options_are_passed_to_operator(
    spark, folder, target, command, finding, expected
):
    main([*command.split(), "--source", folder, "--output", target], JOBS)
    assert_rows_equal(
        spark.read.parquet(target).select("doc_id", finding),
        enumerate(expected, start=1),
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": (1, -1)}, {"weights": {"a": 0}}, {"share": math.nan}],
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
