from __future__ import annotations

import random

import pytest

from gridpanel.llm import components, jaccard_join, queries
from gridpanel.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_documents,
)
from tests.support import assert_rows, make_df


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def borderline_corpus() -> list[tuple[int, str | None]]:
    """Build edited copies, chains and shared templates on both sides of the Jaccard threshold."""
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "É",
        "é",
        generate_prose(0, 40_000),
        generate_prose(0, 35_000),
    ]
    for seed in range(1, 7):
        words = generate_prose(seed, 150).split()
        for _ in range(20):
            edited = words[rng.randint(0, 25) : 150 - rng.randint(0, 25)]
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = f"typo{rng.random()}"
            texts.append(" ".join(edited))
    texts += [
        numbered_words("chain", start, start + 104) for start in range(0, 120, 10)
    ]
    texts += [
        f"{generate_prose(9, 100)} {numbered_words(f'own{n_unique}_', 0, n_unique)}"
        for n_unique in range(6, 28)
    ]
    texts += [numbered_words("at", 0, 104), numbered_words("at", 0, 84)]
    texts += [numbered_words("under", 0, 104), numbered_words("under", 0, 83)]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


def test_sample_matches_brute_force(spark, data_dir):
    expected = brute_force.near_duplicates(read_sample_documents(data_dir))
    assert_rows(queries.jaccard_join(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("grouped", "width", "percent"), [(False, 5, 80), (True, 3, 85)]
)
def test_matrix_comparison_finds_all_edges_missed_by_grouping(
    spark, monkeypatch, grouped, width, percent
):
    monkeypatch.setattr(jaccard_join, "PAGE_TOKENS", 300)
    if not grouped:
        empty_edges_df = make_df(spark, "a long, b long", [])
        monkeypatch.setattr(jaccard_join, "_grouping_links", lambda *_: empty_edges_df)
    docs = borderline_corpus()
    result_df = find_near_duplicates(documents(spark, docs), width, percent)
    assert_rows(result_df, brute_force.near_duplicates(docs, width, percent))


def templated_corpus(count: int) -> list[tuple[int, str]]:
    """Build documents from one template, substituting 20 unique words into each.

    A few documents have their substitutions at nearly the same positions.
    """
    rng, texts, positions = random.Random(count), [], []
    for doc_id in range(count):
        positions = (
            rng.sample(range(1000), 20)
            if doc_id % 10 < 8
            else [*positions[2:], 500, 800]
        )
        texts.append(
            " ".join(
                f"own{doc_id}_{n}" if n in positions else f"w{n}" for n in range(1000)
            )
        )
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("count", "page_tokens"), [(300, 30_000), (600, jaccard_join.PAGE_TOKENS)]
)
def test_templated_texts_are_compared_in_page_pairs(
    spark, monkeypatch, as_on_a_cluster, count, page_tokens
):
    original_materialize = jaccard_join.materialize
    page_pairs = []

    def record_page_pairs(df):
        materialized_df = original_materialize(df)
        page_pairs.extend(materialized_df.collect() if "page_b" in df.columns else [])
        return materialized_df

    monkeypatch.setattr(jaccard_join, "PAGE_TOKENS", page_tokens)
    monkeypatch.setattr(jaccard_join, "materialize", record_page_pairs)
    docs = templated_corpus(count)
    expected = brute_force.near_duplicates(docs)
    assert_rows(find_near_duplicates(documents(spark, docs)), expected)
    assert 0.7 * count < len({component for *_, component in expected}) < 0.98 * count
    assert 0 < len(page_pairs) < count


def test_dedup_keeps_one_full_row_per_component(spark):
    rows = [
        (2, generate_prose(1)),
        (2, generate_prose(1)),
        (3, generate_prose(1, 115)),
        (None, generate_prose(1)),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(
        spark,
        [*rows, (6, generate_prose(2)), (6, generate_prose(3)), (7, generate_prose(3))],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (2, generate_prose(1)),
        (4, None),
        (5, ""),
        (6, generate_prose(2)),
        (6, generate_prose(3)),
    ]
    assert_rows(
        deduped_df.select("doc_id", "text", "group"), [(*row, 7) for row in expected]
    )


def test_components_span_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 4)
    edges_df = make_df(
        spark, "a long, b long", [(5, 3), (3, 4), (4, 1), (1, 4), (8, 9), (7, 7)]
    )
    assert_rows(components.components(edges_df), [(3, 1), (4, 1), (5, 1), (9, 8)])


def test_small_graphs_are_contracted_in_blocks_before_connected_components(
    spark, monkeypatch
):
    original_connected_components = components.connected_components
    partition_counts = []

    def record_partition_count(contracted_df):
        partition_counts.append(contracted_df.rdd.getNumPartitions())
        return original_connected_components(contracted_df)

    monkeypatch.setattr(components, "connected_components", record_partition_count)
    edges_df = make_df(
        spark, "a long, b long", [(node, node + 1) for node in range(20)]
    )
    assert_rows(components.components(edges_df), [(node, 0) for node in range(1, 21)])
    assert partition_counts == [spark.sparkContext.defaultParallelism]
