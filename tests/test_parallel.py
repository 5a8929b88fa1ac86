"""Tests for splitting files into byte ranges and distributing them across partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridpanel.operators.parallel import plan_file_splits
from gridpanel.operators.reshape import create_literal_df
from tests.support import assert_rows


def make_splits(spark, sizes):
    files_df = create_literal_df(
        spark, sizes.items(), "file_path string, size_bytes long"
    )
    return plan_file_splits(files_df.coalesce(1), split_bytes=100)


def test_splits_cover_every_byte_exactly_once(spark):
    assert_rows(
        make_splits(spark, {"empty": 0, "full": 100, "over": 101}).drop("size_bytes"),
        [("empty", 0, 0), ("full", 0, 100), ("over", 0, 100), ("over", 100, 101)],
    )


def test_large_file_yields_one_split_per_partition(spark):
    num_splits = 3 * spark.sparkContext.defaultParallelism
    partition_ids = (
        make_splits(spark, {"large": 100 * num_splits})
        .select(F.spark_partition_id())
        .collect()
    )
    assert list(Counter(partition_ids).values()) == [1] * num_splits


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 1, "b": 0}])
def test_partition_count_does_not_exceed_split_count(spark, sizes):
    splits_df = make_splits(spark, sizes)
    assert splits_df.count() == len(sizes)
    assert splits_df.rdd.getNumPartitions() <= max(len(sizes), 1)
