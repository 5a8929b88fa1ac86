"""Helpers for combining, pivoting and unpivoting DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of constant rows, such as report labels, without Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace an expensive column, blocking predicate pushdown for filters on it.

    The optimizer inlines an ordinary column's expression into every filter that uses it. It does
    not inline generator output, so the value is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames with ``union_by_name``, recording each one's label in ``tag_col``."""
    return union_by_name(
        df.withColumn(tag_col, F.lit(label)) for label, df in dfs.items()
    )


def full_outer_join(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that each have one row per key and share only the join keys.

    Chained outer joins shuffle once per input. A single union and aggregation gives the same rows.
    """
    measures = [name for df in dfs for name in df.columns if name not in keys]
    duplicates = sorted({name for name in measures if measures.count(name) > 1})
    if duplicates:
        raise ValueError(f"rename the columns that several tables have: {duplicates}")
    grouped = union_by_name(dfs).groupBy(*keys)
    return grouped.agg(*(F.expr(f"max(`{name}`) AS `{name}`") for name in measures))


def unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into ``(measure, value)`` rows, casting values to double."""
    pairs = ", ".join(f"'{name}', double(`{name}`)" for name in value_cols)
    return df.selectExpr(
        *id_cols, f"stack({len(value_cols)}, {pairs}) AS (measure, value)"
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot on ``pivot_col`` and sum ``value``; ``aliases`` maps labels to output column names.

    A cell is 0 if all its values are null, and null if it has no rows.
    """
    amount = F.coalesce(F.col(value), F.lit(0))
    return df.groupBy(*keys).agg(
        *(
            F.sum(F.when(F.col(pivot_col) == label, amount)).alias(alias)
            for label, alias in aliases.items()
        )
    )
