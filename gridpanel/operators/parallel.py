"""Helpers that increase parallelism when inputs or jobs are small."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Result = TypeVar("Result")

# With fewer splits than this per core, a selective filter can leave most cores idle.
_SUFFICIENT_SPLITS_PER_CORE = 4
# Approximate time to open a file, as a fraction of the time to read one split.
_FILE_OPEN_COST = 1 / 64


def repartition_if_needed(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan across all cores for expensive per-row work if it has too few splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= _SUFFICIENT_SPLITS_PER_CORE * num_cores:
        return df
    return df.repartition(num_cores, *keys)


def plan_file_splits(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Split each listed file into ``start`` to ``end`` byte ranges and distribute them over tasks.

    ``files_df`` is a materialized table with ``size_bytes``. An empty file still gets one split.
    Partitioning is round-robin because hashing would give some tasks several splits and leave a
    third of them empty. A few new files use only a few tasks, regardless of cluster size.
    """
    start_expr = (
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {split_bytes:d})) AS start"
    )
    end_expr = f"least(start + {split_bytes:d}, size_bytes) AS end"
    splits_df = files_df.selectExpr("*", start_expr).selectExpr("*", end_expr)
    cost = f"(end - start) / {split_bytes:d} + {_FILE_OPEN_COST}D"
    num_splits, total_cost = splits_df.selectExpr(
        "count(*)", f"floor(zeroifnull(sum({cost})))"
    ).first()
    num_tasks = min(
        max(total_cost, files_df.sparkSession.sparkContext.defaultParallelism),
        num_splits,
    )
    return splits_df.repartition(max(num_tasks, 1))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and scratch scope."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]
