import math
import random
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from holdfast.llm.jobs import source_mix
from holdfast.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    split_on_whitespace,
)

COLUMNS = "doc_id text source"


def reference_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 3.0 * sizes[s] for s in weights if weights[s] * scale > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weights[source] for source in weights if source not in capped
        }


def test_plan_mix_matches_sort_based_reference(spark):
    rng = random.Random(1)
    names = ["Z", "a", "b", "é", "\uffff", "😀", None]
    sources = rng.choices(names, [1, 5, 100, 30, 9, 20, 30], k=3000)
    rows = [
        (n, generate_text(rng, rng.randint(1, 30)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(-n, text, "b") for n, text in enumerate(EDGE_CASE_TEXTS, 1)] + [
        (None, None, "empty")
    ]
    quality = (F.abs("doc_id") % 4 + 1).alias("quality")
    doc_hash = F.xxhash64(F.lit(0), "doc_id", F.coalesce("text", F.lit(""))).alias(
        "hash"
    )
    plan = plan_mix(make_df(spark, rows, COLUMNS), quality=quality)
    plan = plan.select("*", quality, doc_hash).collect()

    sizes, cumulative_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    targets = reference_target_sizes(sizes)
    assert len(plan) == len(rows) and targets["Z"] == 3 * sizes["Z"]
    for row in sorted(
        plan, key=lambda r: -math.log(r.hash % 2**64 / 2**64) / (r.quality or 1)
    ):
        size = len(split_on_whitespace(row.text))
        epochs, remainder = divmod(targets[row.source], max(sizes[row.source], 1))
        copies = epochs + (cumulative_sizes[row.source] + size / 2 < remainder)
        cumulative_sizes[row.source] += size
        expected = (
            size,
            sizes[row.source],
            pytest.approx(targets[row.source]),
            copies * size,
        )
        assert (row.size, row.source_size, row.target, row.taken) == expected


def test_higher_quality_documents_are_sampled_more_often(spark):
    rows = [(n, "some words" if n % 2 else "some ###", "web") for n in range(4000)]
    docs = make_df(spark, rows, COLUMNS)
    counts = Counter(
        row.text for row in mix_sources(docs, MixConfig(share=0.1)).collect()
    )
    assert counts.total() == 400 and counts["some words"] > 8 * counts["some ###"] > 0


def test_full_epochs_come_first_and_tied_rows_are_sampled_together(spark):
    rows = [
        (1, "a b", "small"),
        (1, "a b", "small"),
        (2, "c " * 96, "large"),
        (3, "d", "unnamed"),
    ]
    mixed = mix_sources(
        make_df(spark, rows, COLUMNS), MixConfig({"small": 1, "large": 1})
    )
    assert_rows_equal(
        mixed.select("doc_id", "epoch"), [(1, 1), (1, 2), (1, 3)] * 2 + [(2, 1)]
    )


def test_job_is_within_half_a_document_of_targets_without_python_udfs(spark, source):
    plan = source_mix(spark, source)
    assert not re.search("Python|Arrow", physical_plan(plan))
    source_stats = (
        plan.groupBy("source", "target").agg(F.sum("taken"), F.max("size")).collect()
    )
    assert all(
        abs(taken - target) <= max_size / 2
        for _, target, taken, max_size in source_stats
    )
