"""Window functions for daily time series.

A daily series has at most one row per key and calendar day, so window partitions stay small
regardless of source data volume. All frames are row-based: a missing date does not count as a gap.
For longer series see ``gridpanel.operators.ordered``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

FILLED_DECIMALS = 9


def interpolate_linear(
    df: DataFrame, key: str, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Linearly interpolate interior nulls by row position and forward-fill trailing nulls.

    Leading nulls and non-null values are left unchanged.
    """
    window = f"(PARTITION BY `{key}` ORDER BY `{order_by}`)"
    neighbour_exprs = [
        f"{window_fn}(IF(`{name}` IS NULL, NULL, struct(_place AS place, `{name}` AS value)))"
        f" IGNORE NULLS OVER {window} AS `_{side}_{name}`"
        for name in columns
        for window_fn, side in (("lag", "before"), ("lead", "after"))
    ]

    def fill_nulls(name: str) -> str:
        before = f"`_before_{name}`"
        after = f"`_after_{name}`"
        numerator = f"({after}.value - {before}.value) * (_place - {before}.place)"
        interpolated = (
            f"{before}.value + {numerator} / ({after}.place - {before}.place)"
        )
        fill_value = (
            f"coalesce(round({interpolated}, {FILLED_DECIMALS}), {before}.value)"
        )
        return f"coalesce(`{name}`, {fill_value}) AS `{name}`"

    return (
        df.selectExpr("*", f"row_number() OVER {window} AS _place")
        .selectExpr("*", *neighbour_exprs)
        .selectExpr(
            *(
                fill_nulls(name) if name in columns else f"`{name}`"
                for name in df.columns
            )
        )
    )


def add_lags(
    df: DataFrame,
    key: str,
    order_by: str,
    prefixes: Mapping[str, str],
    lags: Sequence[int],
) -> DataFrame:
    """Add ``<prefix>_lag<k>``, the value ``k`` rows earlier, for each ``column: prefix``."""
    window = f"(PARTITION BY `{key}` ORDER BY `{order_by}`)"
    return df.selectExpr(
        "*",
        *(
            f"lag(`{column}`, {lag:d}) OVER {window} AS `{prefix}_lag{lag}`"
            for column, prefix in prefixes.items()
            for lag in lags
        ),
    )


def holds_for_consecutive_rows(
    condition: Column, key: str, order_by: str, length: int
) -> Column:
    """Return whether ``condition`` is true for the current and previous ``length - 1`` rows."""
    return F.count_if(condition).over(_trailing_window(key, order_by, length)) == length


def rolling_std(
    column: str, key: str, order_by: str, size: int, min_periods: int = 2
) -> Column:
    """Return the sample standard deviation over the last ``size`` rows.

    The result is null if the window has fewer than ``min_periods`` non-null values.
    """
    window = _trailing_window(key, order_by, size)
    return F.when(
        F.count(column).over(window) >= min_periods, F.stddev_samp(column).over(window)
    )


def series_quantile(column: str, key: str, level: float) -> Column:
    """Return the exact, linearly interpolated quantile of the key's full series on every row."""
    return F.percentile(column, level).over(Window.partitionBy(key))


def find_streaks(
    df: DataFrame, condition: Column, key: str, order_by: str, value: str
) -> DataFrame:
    """Find maximal streaks of consecutive rows that satisfy ``condition``, which must not be null.

    Returns each streak's ``first`` and ``last`` order value, ``row_count`` and ``peak`` value.
    """
    streak_id = F.count_if(~condition).over(Window.partitionBy(key).orderBy(order_by))
    return (
        df.withColumn("_run", streak_id)
        .filter(condition)
        .groupBy(key, "_run")
        .agg(
            F.expr(f"min(`{order_by}`) AS first"),
            F.expr(f"max(`{order_by}`) AS last"),
            F.expr("count(*) AS row_count"),
            F.expr(f"max(`{value}`) AS peak"),
        )
        .drop("_run")
    )


def _trailing_window(key: str, order_by: str, size: int) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy(order_by)
        .rowsBetween(1 - size, Window.currentRow)
    )
