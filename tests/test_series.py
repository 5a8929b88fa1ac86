from __future__ import annotations

import pytest

from gridpanel.functions.numbers import is_above
from gridpanel.operators import series
from tests.support import assert_rows, make_df


@pytest.fixture
def days(spark):
    """Factory for an irregularly spaced series, with a second key to detect leakage across keys."""

    def make_series(*values):
        rows = [("a", i**2, value) for i, value in enumerate(values)]
        return make_df(
            spark,
            "key string, day int, x double",
            [*rows, ("b", -1, 99.0), ("b", 99, 99.0)],
        )

    return make_series


def collect_column(df, name):
    return [row[name] for row in df.filter("key = 'a'").orderBy("day").collect()]


def test_nulls_are_interpolated_by_row_position(days):
    filled_df = series.interpolate_linear(
        days(None, 10, None, None, 20, None), "key", "day", ["x"]
    )
    assert collect_column(filled_df, "x") == [
        None,
        10,
        13.333333333,
        16.666666667,
        20,
        20,
    ]


def test_streak_is_flagged_once_minimum_length_is_reached(days):
    flag = series.holds_for_consecutive_rows(is_above("x", 35), "key", "day", 3)
    flagged_df = days(36, 37, 38, 39, 35, 36, None, 36).withColumn("flag", flag)
    assert collect_column(flagged_df, "flag") == [
        False,
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_streaks_are_broken_by_missing_values(days):
    streaks_df = series.find_streaks(
        days(36, 38, 37, None, 36, 20), is_above("x", 35), "key", "day", "x"
    )
    assert_rows(
        streaks_df,
        [("a", 0, 4, 3, 38.0), ("a", 16, 16, 1, 36.0), ("b", -1, 99, 2, 99.0)],
    )


def test_lags_use_row_offsets(days):
    lagged_df = series.add_lags(days(1, None, 3, 4), "key", "day", {"x": "was"}, [1, 2])
    assert collect_column(lagged_df, "was_lag1") == [None, 1, None, 3]
    assert collect_column(lagged_df, "was_lag2") == [None, None, 1, None]


def test_rolling_std_requires_two_values(days):
    std_df = days(10, 20, 30, None, None).withColumn(
        "std", series.rolling_std("x", "key", "day", 3)
    )
    assert collect_column(std_df, "std") == pytest.approx(
        [None, 50**0.5, 10, 50**0.5, None]
    )


def test_series_quantile_interpolates(days):
    quantile_df = days(1, 2, 3, 4, 100, None).withColumn(
        "q", series.series_quantile("x", "key", 0.9)
    )
    assert collect_column(quantile_df, "q") == pytest.approx([61.6] * 6)
