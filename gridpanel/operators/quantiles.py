"""Exact quantiles, box plots and column profiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
computes value counts first and range-partitions them into blocks. The block totals identify the
few blocks that contain the target ranks, and only those are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gridpanel.functions.numbers import nan_to_null
from gridpanel.operators.ordered import add_range_blocks
from gridpanel.operators.reshape import create_literal_df
from gridpanel.storage.scratch import Lookup, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_COLUMNS = ("n", *QUARTILES, "whisker_low", "whisker_high", "outlier_count")
_PROFILE_COLUMNS = (
    "n",
    "missing_count",
    "mean",
    "std",
    "min_value",
    *QUARTILES,
    "max_value",
)

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY. Each margin is the fraction of
# values a bracket covers on either side of a quartile; the last margin covers all values.
SKETCH_ACCURACY = 5_000
_BRACKET_MARGINS = (0.0005, 0.01, 1.0)

# Weighted moments, centred on the median to avoid losing precision when the mean is large.
_MEAN_OFFSET = "sum(weight * (value - median)) / n"
_MEAN = f"median + {_MEAN_OFFSET}"
_STD = f"""sqrt(try_divide(
    sum(weight * (value - median) * (value - median)) - n * pow({_MEAN_OFFSET}, 2), n - 1
))"""


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute each group's count ``n`` and a linearly interpolated quantile per named level.

    Null and NaN values are skipped, as are rows with a null key.
    """
    return _compute_weighted_quantiles(
        _count_values(df.filter(nan_to_null(value).isNotNull()), keys, value),
        keys,
        levels,
    )


def box_summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the ``mean``, sample ``std`` and box plot statistics for each group.

    Whiskers are the most extreme values within 1.5 * IQR of the box, and values beyond them are
    outliers. Null and NaN values are skipped, as are rows with a null key.
    """
    counts_df = _count_values(df.filter(nan_to_null(value).isNotNull()), keys, value)
    quartiles = Lookup(_compute_weighted_quantiles(counts_df, keys, QUARTILES))
    is_inlier = "value BETWEEN q1 - 1.5D * (q3 - q1) AND q3 + 1.5D * (q3 - q1)"
    return (
        counts_df.join(quartiles.join_side, list(keys))
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.expr(f"{_MEAN} AS mean"),
            F.expr(f"{_STD} AS std"),
            F.expr(f"min(value) FILTER (WHERE {is_inlier}) AS whisker_low"),
            F.expr(f"max(value) FILTER (WHERE {is_inlier}) AS whisker_high"),
            F.expr(f"sum(IF({is_inlier}, 0, weight)) AS outlier_count"),
        )
        .selectExpr(*keys, "mean", "std", *BOX_COLUMNS)
    )


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per column.

    The first pass computes the moments and uses a sketch to narrowly bracket each quartile. The
    second only counts values outside the brackets, so just the few inside are shuffled and sorted.
    """
    cast_exprs = ", ".join(f"nanvl(double(`{name}`), NULL)" for name in columns)
    values_df = df.selectExpr(f"posexplode(array({cast_exprs})) AS (column_no, value)")
    bracket_levels = [
        min(max(level + sign * margin, 0.0), 1.0)
        for margin in _BRACKET_MARGINS
        for level in QUARTILES.values()
        for sign in (-1, 1)
    ]
    stats_df = materialize(
        values_df.groupBy("column_no").agg(
            F.expr("count(value) AS n"),
            F.expr("count_if(value IS NULL) AS missing_count"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_samp(value) AS std"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.percentile_approx("value", bracket_levels, SKETCH_ACCURACY).alias(
                "edges"
            ),
        )
    )
    sketches = stats_df.filter("n > 0").select("column_no", "n", "edges").collect()
    for margin in _BRACKET_MARGINS:
        brackets = {
            row.column_no: _get_quartile_brackets(row, margin) for row in sketches
        }
        quartiles_df = _compute_bracketed_quartiles(
            values_df.filter("value IS NOT NULL"), brackets, len(columns)
        )
        if quartiles_df.filter("NOT is_exact").isEmpty():
            break
    names_df = create_literal_df(
        df.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return (
        names_df.join(stats_df, "column_no", "left")
        .join(quartiles_df, "column_no", "left")
        .fillna(0, ["n", "missing_count"])
        .select("column_name", *_PROFILE_COLUMNS)
    )


def _get_quartile_brackets(sketch: Row, min_margin: float) -> list[float]:
    """Return the six bounds of the narrowest brackets expected to hold each quartile's neighbours."""
    required_margin = max(min_margin, _BRACKET_MARGINS[0] / 2 + 2 / sketch.n)
    for index, margin in enumerate(_BRACKET_MARGINS[:-1]):
        if margin >= required_margin:
            return sketch.edges[6 * index : 6 * index + 6]
    return [-math.inf, math.inf] * len(QUARTILES)


def _compute_bracketed_quartiles(
    values_df: DataFrame, brackets: Mapping[int, Sequence[float]], column_count: int
) -> DataFrame:
    """Compute quartiles after collapsing each range outside the brackets to one value within it.

    This preserves order, so a quartile is exact if both neighbouring values are in its bracket.
    """
    column_bounds = [
        brackets.get(column_no, [0.0] * 6) for column_no in range(column_count)
    ]

    def build_lookup_sql(values: Iterable[float]) -> str:
        literals = (f"double('{value}')" for value in values)
        return f"array({', '.join(literals)})[column_no]"

    cases, checks = [], []
    for index, name in enumerate(QUARTILES):
        lows, highs = (
            [bounds[2 * index + side] for bounds in column_bounds] for side in (0, 1)
        )
        below = build_lookup_sql(math.nextafter(low, -math.inf) for low in lows)
        low, high = build_lookup_sql(lows), build_lookup_sql(highs)
        cases.append(f"WHEN value < {low} THEN {below} WHEN value <= {high} THEN value")
        checks.append(f"{name}_below >= {low} AND {name}_above <= {high}")
    above = build_lookup_sql(
        math.nextafter(bounds[-1], math.inf) for bounds in column_bounds
    )
    collapsed_df = values_df.withColumn(
        "value", F.expr(f"CASE {' '.join(cases)} ELSE {above} END")
    )
    counts_df = _count_values(collapsed_df, ["column_no"], "value")
    quartiles_df = _compute_weighted_quantiles(
        counts_df, ["column_no"], QUARTILES, with_neighbours=True
    )
    return materialize(
        quartiles_df.selectExpr(
            "column_no", *QUARTILES, f"{' AND '.join(checks)} AS is_exact"
        )
    )


def _count_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return range-partitioned value counts as ``(keys, value, weight, block)`` rows."""
    values_df = df.select(*keys, nan_to_null(value).cast("double").alias("value"))
    counts_df = values_df.groupBy(*keys, "value").agg(F.expr("count(*) AS weight"))
    return add_range_blocks(counts_df, [*keys, "value"])


def _compute_weighted_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    with_neighbours: bool = False,
) -> DataFrame:
    """Compute linearly interpolated quantiles from value counts.

    Ranks are 0-based. Each block or value covers the ranks in ``[upto - weight, upto)``.
    """
    positions = {name: f"((n - 1) * {level!r}D)" for name, level in levels.items()}

    def contains_rank(rank: str) -> str:
        return f"upto - weight <= {rank} AND {rank} < upto"

    def get_value_at(rank: str) -> str:
        return f"max(value) FILTER (WHERE {contains_rank(rank)})"

    agg_exprs = []
    for name, pos in positions.items():
        lower = get_value_at(f"floor({pos})")
        upper = get_value_at(f"ceil({pos})")
        agg_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({pos} - floor({pos})) AS {name}"
        )
        if with_neighbours:
            agg_exprs += [f"{lower} AS {name}_below", f"{upper} AS {name}_above"]

    window = Window.partitionBy(*keys)
    ranks = [
        f"{round_fn}({pos})"
        for pos in positions.values()
        for round_fn in ("floor", "ceil")
    ]
    target_blocks_df = (
        counts_df.groupBy(*keys, "block")
        .agg(F.expr("sum(weight) AS weight"))
        .withColumns(
            {
                "n": F.sum("weight").over(window),
                "upto": F.sum("weight").over(window.orderBy("block")),
            }
        )
        .filter(" OR ".join(map(contains_rank, ranks)))
        .selectExpr(*keys, "block", "n", "upto - weight AS earlier")
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("value")
    return (
        counts_df.join(Lookup(target_blocks_df).join_side, [*keys, "block"])
        .withColumn("upto", F.col("earlier") + F.sum("weight").over(block_window))
        .groupBy(*keys, "n")
        .agg(*map(F.expr, agg_exprs))
    )
