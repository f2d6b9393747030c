import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from holdfast.llm import packed
from holdfast.llm.jobs import token_counts
from holdfast.llm.token_counts import TokenCounter, count_tokens
from holdfast.sources.inputs import open_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, tokenizer_path

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\u00a0\u2003\u3000\x85aé漢ก😀1.'▁\u0301",
    "'s",
    "word",
    "<|endoftext|>",
    "<s>",
]
TEXT_FRAGMENTS += ',;:/"'


def reference_token_counts(name, texts):
    if name.endswith(".model"):
        return list(
            map(len, SentencePieceProcessor(str(tokenizer_path(name))).encode(texts))
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_text_preserves_token_counts(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(20_000)
    ]
    texts += EDGE_CASE_TEXTS[1:]
    counter = TokenCounter(
        tokenizer_path(name).read_bytes(), tokenizer_path(name).suffix
    )
    assert counter.may_cut
    assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
        name, texts
    )


def test_text_is_not_split_for_context_sensitive_tokenizer():
    tokenizer = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    tokenizer.normalizer = normalizers.Prepend("start ")
    expected = len(tokenizer.encode("one two three"))
    tokenizer.enable_truncation(2)
    counter = TokenCounter(tokenizer.to_str().encode(), ".json")
    assert counter.count(pa.array(["one two three"])).tolist() == [expected]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * n for n in [10] * 500 + [5000, 968, 968, 0] + [200] * 50])
    batches = packed.slice_by_bytes(texts, 1000)
    assert [n for batch in batches for n in range(len(texts))[batch]] == list(
        range(len(texts))
    )
    assert all(sum(map(len, texts[batch][1:].to_pylist())) <= 1000 for batch in batches)


def test_counts_all_tokens_in_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 200_000)]
    result = count_tokens(
        make_df(spark, enumerate(texts)), tokenizer_path("byte_bpe_50k.json")
    )
    texts = [text or "" for text in texts]
    counts = reference_token_counts("byte_bpe_50k.json", texts)
    expected = [(n, len(text.encode()), counts[n]) for n, text in enumerate(texts)]
    assert_rows_equal(result.drop("text"), expected)


def test_job_matches_reference_token_counts(spark, source):
    docs = open_table(spark, source, "documents").collect()
    counts = reference_token_counts("byte_bpe_50k.json", [row.text for row in docs])
    pairs = zip(docs, counts, strict=True)
    expected = [(row.doc_id, len(row.text.encode()), n, n > 512) for row, n in pairs]
    assert_rows_equal(token_counts(spark, source), expected)
