"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gridpanel.llm import decontamination, queries
from gridpanel.llm.decontamination import decontaminate, find_contamination
from tests.llm.brute_force import ngrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_reference_sql,
    with_dummy_columns,
)
from tests.support import assert_rows, make_df

QUESTION = "Which of these ten rivers is the longest one in the land?"


def make_benchmark_df(spark, items):
    return with_dummy_columns(
        make_df(spark, "item_id long, text string", items), ["words", "size", "row"]
    )


def reference_hits(docs, items, width=10):
    def tokenize(text):
        lowered = (text or "").encode().lower().decode()
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    items_by_ngram = {}
    for item_id, text in items:
        for ngram in ngrams(tokenize(text), min(width, len(tokenize(text)) or 1)):
            items_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in docs:
        hit_positions, matched_items = set(), set()
        for length in {len(ngram) for ngram in items_by_ngram}:
            for start, ngram in enumerate(ngrams(tokenize(text), length)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[ngram]
        yield doc_id, len(tokenize(text)), len(hit_positions), sorted(matched_items)


def test_sample_matches_reference_sql(spark, data_dir):
    rows = queries.benchmark_decontamination(spark, data_dir).collect()
    assert_rows(rows, run_reference_sql(data_dir, "benchmark_hits", "benchmark"))
    assert 0 < sum(row.contaminated for row in rows) < len(rows) / 2


@pytest.mark.parametrize("shard_bytes", [decontamination.DEFAULT_SHARD_BYTES, 20_000])
def test_edge_cases_match_brute_force_for_any_shard_count(
    spark, as_on_a_cluster, shard_bytes
):
    rng = random.Random(1)
    long_item = generate_prose(1, 2500)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(6, 14)))) for n in range(40)]
    items += [
        (40, long_item),
        (41, "É one"),
        (41, "İ"),
        (None, "two words"),
        items[0],
        (42, "?!"),
    ]
    items += [(43, None), (44, "z " * 30), (100, items[1][1])]
    texts = ["".join(rng.choices(["a ", "B,", "c_", "A\n"], k=300)) for _ in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        "é one; É ONE",
        "two",
        "words",
        "z-" * 40_000,
        generate_prose(2, 30_000),
    ]
    texts += [
        " ".join(long_item.split()[start:][:10]) for start in (0, 995, 1000, 2490, 2491)
    ]
    docs = [*enumerate(texts), (None, texts[0]), (1, texts[1]), (1, "two, words")]
    result_df = find_contamination(
        documents(spark, docs), make_benchmark_df(spark, items), 10, shard_bytes
    )
    assert_rows(result_df.drop("spans"), reference_hits(docs, items))


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    def constant_hash(_, starts, width):
        return np.zeros(len(starts), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_hash)
    index = decontamination._ShardIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    is_hit, items = index.search(
        decontamination._normalize_words(pa.array(["a d", "b c d"]))
    )
    assert (is_hit.tolist(), items) == ([False, False, False, True, True], {1: {"2"}})


def test_removes_contaminated_spans_or_whole_documents(spark):
    quoted = f"😀 Asked: {QUESTION.upper()} {generate_prose(1, 20)}"
    docs_df = documents(
        spark, [(1, quoted, "en"), (2, QUESTION), (3, None), (None, "Clean.")]
    )
    benchmark_df = make_benchmark_df(spark, [(7, QUESTION)])
    (row,) = find_contamination(docs_df, benchmark_df).filter("doc_id = 1").collect()
    assert list(map(tuple, row.spans)) == [(9, 8 + len(QUESTION), 2, 14)]
    clean = [(3, None), (None, "Clean.")]
    redacted = (1, f"😀 Asked: ? {generate_prose(1, 20)}")
    for share, expected in (
        (0, clean),
        (0.5, [*clean, redacted]),
        (1, [*clean, redacted, (2, "?")]),
    ):
        result_df = decontaminate(docs_df, benchmark_df, max_hit_share=share)
        assert result_df.columns == docs_df.columns
        assert_rows(result_df.select("doc_id", "text"), expected)


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, QUESTION), (2, "")])
    benchmark_df = make_benchmark_df(spark, [(1, QUESTION)])
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
    expected = [(1, 12, 0, [], []), (2, 0, 0, [], [])]
    assert_rows(find_contamination(docs_df, make_benchmark_df(spark, [])), expected)
