"""Ordered window operations for series that are too large for one task.

A standard window sends all rows of a key to one task. These operators partition by *block* as
well, such as the day of a time series, and carry only a summary of each block forward. The block
column must be non-decreasing in the order column. Keys and blocks must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridpanel.storage.scratch import materialize


def add_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into roughly equal blocks and add the partition ID as ``block``.

    Range boundaries come from a random sample, so the result is materialized to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    return materialize(partitioned_df.withColumn("block", F.spark_partition_id()))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, collecting only one count per block."""
    blocks_df = add_range_blocks(df, order_by)
    sizes = dict(blocks_df.groupBy("block").count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=0
    )
    block_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[block]"
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("block").orderBy(*order_by)
    )
    return blocks_df.withColumn(output_col, block_offset + block_row_number).drop(
        "block"
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order_by: str,
    columns: Sequence[str],
) -> DataFrame:
    """Replace each column with its running sum per key, treating nulls as 0."""

    def add_null_safe(previous: Column, current: Column) -> Column:
        return F.coalesce(previous, F.lit(0)) + F.coalesce(current, F.lit(0))

    return _running_aggregate(df, keys, block, order_by, columns, F.sum, add_null_safe)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order_by: str,
    columns: Sequence[str],
) -> DataFrame:
    """Replace each column with its running maximum per key."""
    return _running_aggregate(df, keys, block, order_by, columns, F.max, F.greatest)


def add_rolling_columns(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order_by: str,
    size: int,
    build_cols: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from ``build_cols(window)`` over a trailing window of ``size`` rows per key.

    Only the first rows of a block have frames that cross its boundary. They are computed
    separately, from just the first and last ``size - 1`` rows of every block.
    """
    block_window = Window.partitionBy(*keys, block).orderBy(order_by)
    key_window = Window.partitionBy(*keys).orderBy(order_by)
    flagged_df = df.withColumns(
        {
            "_is_head": F.row_number().over(block_window) < size,
            "_is_tail": F.lead(order_by, size - 1).over(block_window).isNull(),
        }
    )
    interior_df = flagged_df.withColumns(
        build_cols(block_window.rowsBetween(1 - size, 0))
    ).filter("NOT _is_head")
    boundary_df = flagged_df.filter("_is_head OR _is_tail")
    head_df = boundary_df.withColumns(
        build_cols(key_window.rowsBetween(1 - size, 0))
    ).filter("_is_head")
    return interior_df.unionByName(head_df).drop("_is_head", "_is_tail")


def sessionize(
    df: DataFrame, keys: Sequence[str], time: str, value: str, max_gap_minutes: int
) -> DataFrame:
    """Group each key's rows into sessions with at most ``max_gap_minutes`` between rows.

    Returns ``first_time``, ``last_time``, ``row_count`` and the ``peak`` value of each session.
    Sessions are built per day; only those within the gap of midnight are then merged across days.
    """
    gap = f"INTERVAL {max_gap_minutes:d} MINUTES"
    row_sessions_df = df.selectExpr(
        *keys,
        f"{time} AS first_time",
        f"{time} AS last_time",
        "1L AS row_count",
        f"{value} AS peak",
    )
    daily_df = _merge_sessions(row_sessions_df, keys, "date(first_time)", gap)
    is_within_day = f"date(first_time - {gap}) = date(last_time + {gap})"
    return _merge_sessions(
        daily_df, keys, f"IF({is_within_day}, date(first_time), NULL)", gap
    )


def _merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], block: str, gap: str
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "_block").orderBy("first_time")
    is_same_session = F.expr(f"first_time - {gap}") <= F.lag("last_time").over(
        block_window
    )
    return (
        sessions_df.withColumn("_block", F.expr(block))
        .withColumn("_continues", is_same_session)
        .withColumn(
            "_run", F.expr("count_if(_continues IS NOT TRUE)").over(block_window)
        )
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("max(peak) AS peak"),
        )
        .drop("_block", "_run")
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order_by: str,
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    start = Window.unboundedPreceding
    prior_blocks = Window.partitionBy(*keys).orderBy(block).rowsBetween(start, -1)
    window = Window.partitionBy(*keys, block).orderBy(order_by).rowsBetween(start, 0)
    block_aggs_df = df.groupBy(*keys, block).agg(
        *(agg_fn(name).alias(name) for name in columns)
    )
    prefix_aggs_df = block_aggs_df.select(
        *keys,
        block,
        *(agg_fn(name).over(prior_blocks).alias(f"_{name}") for name in columns),
    )
    return (
        df.join(prefix_aggs_df, [*keys, block], "left")
        .withColumns(
            {
                name: combine_fn(F.col(f"_{name}"), agg_fn(name).over(window))
                for name in columns
            }
        )
        .drop(*(f"_{name}" for name in columns))
    )
