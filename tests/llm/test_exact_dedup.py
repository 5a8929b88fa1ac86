from __future__ import annotations

import numpy as np
import pytest

from gridpanel.llm import queries
from gridpanel.llm.exact_dedup import (
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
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
    rows = queries.exact_dedup(spark, data_dir).collect()
    assert_rows(rows, brute_force.exact_duplicates(read_sample_documents(data_dir)))
    assert_rows(rows, run_reference_sql(data_dir, "exact_duplicates"))


@pytest.mark.parametrize("key_bits", [2, 60])
def test_bucket_splits_and_key_collisions_preserve_groups(spark, key_bits):
    long_text = generate_prose(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab ",
        "a\n\nb",
        "A b",
        long_text,
        f"{long_text}\n",
        f"{long_text}!",
    ]
    texts += ["hot"] * 30
    docs = [*enumerate(texts, start=-3), (0, "one"), (0, "one")]
    result_df = find_exact_duplicates(
        documents(spark, [*docs, (None, "one")], 4), 3000, key_bits
    )
    assert_rows(result_df, brute_force.exact_duplicates(docs))


def test_only_oversized_buckets_are_split(spark):
    skewed_df = spark.range(32).selectExpr("id * 2 AS key", "1000 AS n_bytes")
    directory = build_directory(skewed_df, bucket_bytes=800, key_bits=16)
    assert np.bincount(directory).tolist() == [
        1,
        1,
        1,
        1,
        *(2**bits for bits in range(2, 12)),
    ]


def test_dedup_keeps_one_full_row_per_group(spark):
    rows = [
        (1, "a b", "en"),
        (2, "a  b", "de"),
        (3, "c"),
        (3, "c"),
        (4, None),
        (None, "d"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "lang", "kept"),
        [(2, "de", 7), (3, None, 7), (4, None, 7)],
    )
