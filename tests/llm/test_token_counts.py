from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from gridpanel.llm import queries
from gridpanel.llm.token_counts import (
    count_tokens,
    preserves_word_boundaries,
    find_whole_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_documents,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{queries.COUNTING_TOKENIZER}"


def reference_counts(model_path, docs):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    return [
        (i, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for i, text in docs
    ]


def test_sample_counts_match_tokenizer(spark, data_dir, model_path):
    expected = [
        (*row, row[2] > 4096)
        for row in reference_counts(model_path, read_sample_documents(data_dir))
    ]
    assert_rows(queries.token_counts(spark, data_dir).drop("n_whole_tokens"), expected)


def test_counts_match_tokenizer_for_arbitrary_whitespace(spark, model_path):
    rng = random.Random(6)
    parts = [" ", " ", " " * 17, "▁", "\n", "\r", "\t"]
    parts += ["the", "ing", "<s>", "<0x41>", "7", "😀", ";"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(5000)]
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, generate_prose(1, 60_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    counts_df = count_tokens(documents(spark, docs), model_path)
    assert_rows(counts_df.drop("n_whole_tokens"), reference_counts(model_path, docs))


def test_vocabulary_words_use_fast_path(spark, model_path):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    assert preserves_word_boundaries(tokenizer)
    assert b"house" in find_whole_tokens(tokenizer) and b"" not in find_whole_tokens(
        tokenizer
    )
    counts_df = count_tokens(documents(spark, [(1, "the house of zzyzxq")]), model_path)
    assert counts_df.first().n_whole_tokens == 3
