import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.jobs import language_id
from holdfast.llm.language import code_lengths, identify_language, train_language_model
from holdfast.sources.inputs import open_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, make_df, generate_text

# Two synthetic languages.
LANGUAGES = {"north": SYLLABLES, "south": "zé ço wy qu ña ba de or".split()}
COLUMNS = "doc_id text lang"


def steps(text, order):
    padded = b"\xff" * order + (text or "").encode()
    return [
        (padded[i : i + order], padded[i + order]) for i in range(len(padded) - order)
    ]


def reference_ppm_bits(train_texts, text, order):
    """Compute the code length in bits using PPM method C with exclusions, one byte at a time."""
    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        step for train_text in train_texts for step in steps(train_text, order)
    ):
        for skip in range(order + 1):
            context_counts[context[skip:]][byte] += 1
    for context, byte in steps(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[skip:]] for skip in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 30, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for n in range(20)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "north"),
        (1, "", "silent"),
        (2, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    return train_language_model(make_df(spark, rows, COLUMNS))


def test_code_lengths_match_reference_ppm(rows, model):
    texts = [*EDGE_CASE_TEXTS[1:], rows[0][1], generate_text(random.Random(2), 50)]
    assert list(model) == ["north", "south"]
    for lang, bits in zip(model, code_lengths(pa.array(texts), model), strict=True):
        train_texts = [text for _, text, label in rows if label == lang]
        assert bits == pytest.approx(
            [reference_ppm_bits(train_texts, text, 4) for text in texts]
        )


def test_pruned_tree_respects_node_limit_and_probabilities_sum_to_one(spark, rows):
    for tree in train_language_model(
        make_df(spark, rows, COLUMNS), max_nodes=1000
    ).values():
        assert 100 < sum(len(level.grams) for level in tree.levels) <= 500
        for context in (b" bad", b"\xff" * 4, b"????", " zé".encode()):
            ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
            assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_keeps_rare_ngrams_when_training_many_languages(spark):
    text = generate_text(random.Random(4), 1000)
    rows = [(0, text, "north"), *((n, "ba", f"other{n}") for n in range(499))]
    model = train_language_model(make_df(spark, rows, COLUMNS))
    ((bits,),) = code_lengths(pa.array([text]), {"north": model["north"]})
    assert bits == pytest.approx(reference_ppm_bits([text], text, 4))


def test_pruning_preserves_code_lengths_of_retained_ngrams(spark, rows, model):
    for lang, tree in train_language_model(
        make_df(spark, rows, COLUMNS), max_nodes=1000
    ).items():
        for pruned_level, full_level in zip(
            tree.levels, model[lang].levels, strict=False
        ):
            indices = np.searchsorted(full_level.grams, pruned_level.grams)
            assert pruned_level.gram_bits == pytest.approx(
                full_level.gram_bits[indices]
            )


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    rng = random.Random(3)
    mostly_south = f"{generate_text(rng, 50_000)} {generate_text(rng, 400_000, LANGUAGES['south'])}"
    docs = make_df(
        spark, enumerate([generate_text(rng, 20), mostly_south, None, "", "12 + 😀"])
    )
    expected = [
        (0, "north", 1.0),
        (1, "south", 1.0),
        *((n, "und", 0.0) for n in (2, 3, 4)),
    ]
    assert_rows_equal(
        identify_language(docs, model).select("doc_id", "lang_pred", "score"), expected
    )


def test_tie_selects_first_language_and_empty_model_returns_undetermined(spark, model):
    docs = make_df(spark, [(1, "bade")])
    tied_model = dict.fromkeys("ab", model["north"])
    assert_rows_equal(
        identify_language(docs, tied_model).select("lang_pred", "score"), [("a", 0.5)]
    )
    assert_rows_equal(
        identify_language(docs, {}).select("lang_pred", "score"), [("und", 0.0)]
    )


def test_job_is_accurate_on_held_out_documents(spark, source):
    docs = open_table(spark, source, "documents")
    predictions = language_id(spark, source).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.99
    )
