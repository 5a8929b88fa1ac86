from __future__ import annotations

import math
import struct
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from gridpanel.llm import mixing, queries
from gridpanel.llm.mixing import mix_sources, compute_repetition_rates
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_rows


def make_corpus_df(spark, sizes: dict[str | None, int], partitions: int = 2):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(doc_id, "text", "en", source) for doc_id, source in enumerate(sources)]
    return documents(spark, rows, partitions)


def chained_hash(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, where each value's hash seeds the next."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state


def reference_mix(
    rows: list[dict], weights: dict | None = None
) -> list[tuple[int, int]]:
    """Return ordered ``(doc_id, copy_no)`` pairs using inverse transform Poisson sampling."""
    docs = [(row["doc_id"], row["source"] or "", row["text"] or "") for row in rows]
    sizes, copies = Counter(), []
    for _, source, text in docs:
        sizes[source] += len(text) + 1
    weights = weights or {source: math.sqrt(size) for source, size in sizes.items()}
    for doc_id, source, text in docs:
        rate = weights[source] / sum(weights.values()) * sizes.total() / sizes[source]
        parts = bytes(4), struct.pack("<q", doc_id), source.encode(), text.encode()
        row_hash = struct.pack("<Q", chained_hash(*parts))
        n_draws = math.ceil(rate / 16)
        for draw in range(n_draws):
            residual = (
                chained_hash(row_hash, struct.pack("<i", -1 - draw)) >> 11
            ) / 2**53
            count, mean = 0, rate / n_draws
            while (
                residual := residual
                - math.exp(-mean) * mean**count / math.factorial(count)
            ) >= 0:
                sort_key = chained_hash(row_hash, struct.pack("<q", 65 * draw + count))
                copies.append((sort_key ^ 1 << 63, doc_id, 65 * draw + count))
                count += 1
    return [copy[1:] for copy in sorted(copies)]


def test_sampling_and_order_match_python_reference(spark, data_dir):
    mixed = queries.source_mixing(spark, data_dir).select("doc_id", "copy_no").collect()
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    assert list(map(tuple, mixed)) == reference_mix(rows)


def test_heavily_upsampled_row_is_spread_across_tasks(spark, monkeypatch):
    original_each_draw = mixing._each_draw
    draws_per_partition = Counter()

    def record_partitions(*args):
        draws_df = original_each_draw(*args)
        draws_per_partition.update(draws_df.select(F.spark_partition_id()).collect())
        return draws_df

    monkeypatch.setattr(mixing, "DRAWS_PER_STEP", 4)
    monkeypatch.setattr(mixing, "_CHARACTERS_PER_TASK", 2000)
    monkeypatch.setattr(mixing, "_each_draw", record_partitions)
    docs_df = make_corpus_df(spark, {"web": 4000, "tiny": 1})
    weights = {"web": 1, "tiny": 1}
    mixed = (
        mix_sources(docs_df, weights, annotate=True)
        .select("doc_id", "copy_no")
        .collect()
    )
    assert list(map(tuple, mixed)) == reference_mix(
        [row.asDict() for row in docs_df.collect()], weights
    )
    assert draws_per_partition.total() == 126 and max(draws_per_partition.values()) < 30


def test_default_weights_upsample_small_sources(spark):
    rates_df = compute_repetition_rates(make_corpus_df(spark, {"large": 90, None: 10}))
    assert_rows(rates_df, [("large", 450, 0.75, 75 / 90), ("", 50, 0.25, 2.5)])


def test_copy_counts_are_poisson_distributed_and_match_weights(spark):
    docs_df = make_corpus_df(spark, {"web": 8000, "books": 200, "unlisted": 1800})
    mixed_df = mix_sources(docs_df, {"web": 3, "books": 2, "absent": 5}, epochs=2)
    counts = Counter(doc_id for (doc_id,) in mixed_df.select("doc_id").collect())
    web = [counts[i] for i in range(8000)]
    books = [counts[i] for i in range(8000, 8200)]
    poisson_pmf = [
        math.exp(-1.5) * 1.5**count / math.factorial(count) for count in range(5)
    ]
    assert np.bincount(web)[:5] / 8000 == pytest.approx(poisson_pmf, abs=0.02)
    assert (np.mean(books), np.var(books)) == (
        pytest.approx(40, abs=2),
        pytest.approx(40, abs=15),
    )
    assert max(counts) < 8200


def test_order_is_shuffled_and_deterministic_per_seed(spark):
    def collect_doc_ids(partitions, seed):
        mixed_df = mix_sources(
            make_corpus_df(spark, {"a": 900, "b": 100}, partitions), seed=seed
        )
        return [row.doc_id for row in mixed_df.collect()]

    baseline = collect_doc_ids(1, seed=0)
    assert baseline == collect_doc_ids(4, seed=0) != collect_doc_ids(1, seed=1)
    assert abs(np.corrcoef(baseline[:-1], baseline[1:])[0, 1]) < 0.1


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 30_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(docs_df, epochs=12)
    assert mixed_df.columns == docs_df.columns and set(mixed_df.collect()) == set(
        docs_df.collect()
    )
    duplicates = (
        mix_sources(docs_df, epochs=12, annotate=True).filter("doc_id = 3").collect()
    )
    assert Counter(row.copy_no for row in duplicates) == dict.fromkeys(
        range(len(duplicates) // 2), 2
    )
    assert mix_sources(docs_df, {"absent": 1}).isEmpty()
