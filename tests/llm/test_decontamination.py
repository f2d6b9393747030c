import random
import re

import pytest
from pyspark.sql import functions as F

from holdfast.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contamination,
)
from holdfast.llm.jobs import benchmark_overlap
from holdfast.llm.joins import BloomFilter
from holdfast.operators import skew
from holdfast.sources.inputs import open_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text


def normalised_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_contaminated_positions(words, item_words):
    """Yield contaminated word positions by checking every alignment and window of the item."""
    is_long_enough = len(item_words) >= 8 or len("".join(item_words)) >= 30
    for offset in range(-len(item_words), len(words)):
        matches = [
            i
            for i, word in enumerate(item_words, offset)
            if 0 <= i < len(words) and words[i] == word
        ]
        for start in matches:
            window = [i for i in matches if start <= i < start + 13]
            if is_long_enough and len(window) >= min(11, len(item_words)):
                yield from window


def reference_decontaminate(rows, items):
    for doc_id, text in rows:
        words = normalised_words(text)
        matches = {
            n: set(find_contaminated_positions(words, normalised_words(item)))
            for n, item in items
        }
        positions = set().union(*matches.values())
        first_item = min((n for n in matches if matches[n]), default=None)
        yield doc_id, bool(positions), len(positions), first_item, min(
            positions, default=None
        ), max(positions, default=None)


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_matches_brute_force_on_edited_benchmark_items(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(1)
    passages = [generate_text(rng, n) + " été" for n in (6, 7, 9, 11, 12, 20, 40)]
    items = list(enumerate([*passages, passages[-1], None, ""]))

    def make_overlapping_text():
        words = rng.choice(passages).split()[rng.choice([0, 0, 3]) :]
        for position in rng.sample(range(len(words)), rng.randint(0, len(words) // 3)):
            words[position] = "other"
        excerpt = rng.choice([" ", ",\n", "” “"]).join(words)
        context = [generate_text(rng, rng.randint(0, 9)) for _ in range(2)]
        return f" {rng.choice([excerpt, excerpt.upper()])} ".join(context)

    rows = [
        *enumerate([*(make_overlapping_text() for _ in range(300)), *EDGE_CASE_TEXTS])
    ]
    rows += [
        (None, passages[-1]),
        (None, "clean"),
        (0, passages[-1]),
        (0, passages[-1]),
    ]
    expected = list(reference_decontaminate(rows, items))
    assert 50 < sum(row[1] for row in expected) < 250
    flagged = flag_contamination(
        make_df(spark, rows), make_df(spark, items, "item_id text")
    )
    assert_rows_equal(flagged.drop("text"), expected)


def test_drops_long_document_ending_with_benchmark_item(spark):
    rng = random.Random(2)
    item = generate_text(rng, 15)
    long_text = generate_text(rng, 300_000)
    docs = make_df(spark, [(1, f"{long_text} {item}"), (2, long_text), (3, None)])
    for items, expected_ids in ([(1, item)], [2, 3]), ([], [1, 2, 3]):
        clean_df = drop_contaminated(docs, make_df(spark, items, "item_id text"))
        assert_rows_equal(clean_df.select("doc_id"), [[n] for n in expected_ids])


def test_unspaced_scripts_are_compared_by_character(spark):
    # The benchmark items and documents are synthetic.
    items = [
        "小明有三个苹果，他又买了五个，现在有几个？",
        "たろうはリンゴを三つ買いました。",
        "แมวสีดำนอนอยู่บนโต๊ะ",
    ]
    cases = [
        (f"请问：{items[0]}答案是八", 18, 0, 2, 19),
        ("quiz小红有三个苹果 他又买了六个。现在有几个ok", 16, 0, 1, 18),
        (f"𠮷田「{items[1]}」と", 15, 1, 2, 16),
        (f"มี{items[2]}นะ", 16, 2, 1, 16),
        ("小明有三个苹果，今天的天气很好，我们去公园", 0, None, None, None),
    ]
    docs = make_df(spark, enumerate(case[0] for case in cases))
    flagged = flag_contamination(docs, make_df(spark, enumerate(items), "item_id text"))
    assert_rows_equal(flagged.drop("doc_id", "contaminated"), cases)


def test_short_item_requires_full_match_and_minimum_length(spark):
    # The benchmark items and documents are synthetic.
    items = ["Which enzyme phosphorylates glucose?", "é" * 30, "ü" * 29, "What is it?"]
    contaminated_texts = [
        "So: WHICH enzyme, phosphorylates\nglucose then",
        f"an {items[1]}",
    ]
    clean_texts = [
        "Which enzyme phosphorylates",
        "glucose",
        "Which enzyme phosphorylates glucoses",
    ]
    clean_texts += items[2:]
    docs = make_df(spark, enumerate(contaminated_texts + clean_texts))
    clean_df = drop_contaminated(docs, make_df(spark, enumerate(items), "item_id text"))
    assert_rows_equal(clean_df.select("text"), [[text] for text in clean_texts])


def test_rejects_masks_that_could_miss_a_match():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(substitutions=3)
    assert (
        OverlapConfig(substitutions=3, masks=("101111", "111011", "1100001011")).lead
        == 7
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    bloom_filter = BloomFilter(hashes.where("id < 1000"), F.col("hash"), slot_bits=9)
    matched_ids = {
        row.id for row in bloom_filter.screen(hashes, F.col("hash")).collect()
    }
    assert matched_ids >= set(range(1000)) and len(matched_ids) < 1100
    match_mask = bloom_filter.for_arrays()(
        hashes.toArrow()["hash"].to_numpy().view("uint64")
    )
    assert set(match_mask.nonzero()[0]) == matched_ids


def test_job_flags_documents_containing_benchmark_items(spark, source):
    docs, items = (
        {
            r[0]: " ".join(normalised_words(r.text))
            for r in open_table(spark, source, name).collect()
        }
        for name in ("documents", "benchmark")
    )
    expected = [
        (n, any(item in text for item in items.values())) for n, text in docs.items()
    ]
    assert_rows_equal(
        benchmark_overlap(spark, source).select("doc_id", "contaminated"), expected
    )
