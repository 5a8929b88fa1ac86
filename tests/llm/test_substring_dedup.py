from __future__ import annotations

import random
import re

import pytest

from gridpanel.llm import occurrences, queries
from gridpanel.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_reference_sql,
    read_sample_documents,
)
from tests.support import assert_rows


def test_sample_matches_brute_force_and_sql(spark, data_dir):
    deduplicated = brute_force.remove_repeated_spans(read_sample_documents(data_dir))
    expected = [(*counts, brute_force.digest(text)) for *counts, text in deduplicated]
    rows = queries.substring_dedup(spark, data_dir).collect()
    assert_rows(rows, expected)
    assert_rows(rows, run_reference_sql(data_dir, "without_repeated_passages"))


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("window", "relayed"), [(2, False), (13, False), (50, False), (13, True)]
)
def test_detects_repeated_passages_at_every_alignment(
    spark, monkeypatch, configure, window, relayed
):
    if relayed:
        monkeypatch.setattr(occurrences, "TEXT_BYTES_PER_PART", 20_000)
        monkeypatch.setattr(occurrences, "MOST_DESTINATIONS", 5)
    monkeypatch.setattr(occurrences, "OCCURRENCES_PER_BLOCK", 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.gridpanel.broadcastLimitBytes", 0)
    rng = random.Random(window)
    source = generate_prose(1, 40_000)
    texts = [*EDGE_CASE_TEXTS, source, "again " * 200, source[-600:]]
    for i in range(150):
        start = rng.randrange(300)
        length = window + rng.randint(-1, 2)
        unique_words = [f"own{i}_{position}" for position in range(rng.randrange(22))]
        texts.append(
            "\n".join(
                [
                    *unique_words,
                    *source[:5000].split()[start:][:length],
                    *unique_words[:3],
                ]
            )
        )
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(30)]
    docs = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    result_df = remove_repeated_passages(documents(spark, docs, 3), window)
    assert_rows(result_df, brute_force.remove_repeated_spans(docs, window))


def test_rows_with_same_or_null_id_are_not_deduplicated_against_each_other(spark):
    text = generate_prose(1, 20)
    docs_df = documents(
        spark, [(None, text), (1, text), (1, text), (2, text), (2, text)]
    )
    expected = [(None, 20, 0, text), *[(1, 20, 0, text), (2, 20, 20, "")] * 2]
    assert_rows(remove_repeated_passages(docs_df), expected)


def test_texts_are_shuffled_once_when_duplicates_cannot_be_broadcast(
    spark, tmp_path, as_on_a_cluster
):
    docs = [
        (doc_id, f"{generate_prose(doc_id, 30)} {generate_prose(99, 20)}")
        for doc_id in range(20)
    ]
    documents(spark, [*docs, (None, generate_prose(99, 20))]).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    expected = [
        *brute_force.remove_repeated_spans(docs),
        (None, 20, 0, generate_prose(99, 20)),
    ]
    assert_rows(result_df.collect(), expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#\w+\]", plan)
