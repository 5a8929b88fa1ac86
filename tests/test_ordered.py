from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridpanel.operators.ordered import (
    sessionize,
    add_row_numbers,
    add_rolling_columns,
    running_max,
    running_sum,
)
from tests.support import assert_rows, parse_ts, make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def series(spark):
    """Skewed series: a hot key with dense blocks, a sparse key and a single-row key."""
    rng = random.Random(3)
    times_by_key = {
        "hot": rng.sample(range(400), 300),
        "sparse": rng.sample(range(400), 25),
        "lone": [7],
    }
    rows = [
        (key, time // 10, time, rng.choice([None, *range(-9, 30)]))
        for key in times_by_key
        for time in times_by_key[key]
    ]
    return make_df(spark, "key string, block int, time int, value bigint", rows)


def test_running_aggregates_match_native_window(series):
    window = Window.partitionBy("key").orderBy("time")
    expected_sum_df = series.withColumn(
        "value", F.coalesce(F.sum("value").over(window), F.lit(0))
    )
    expected_max_df = series.withColumn("value", F.max("value").over(window))
    assert_rows(
        running_sum(series, ["key"], "block", "time", ["value"]),
        expected_sum_df.collect(),
    )
    assert_rows(
        running_max(series, ["key"], "block", "time", ["value"]),
        expected_max_df.collect(),
    )


@pytest.mark.parametrize("size", [1, 3, 14])
def test_rolling_windows_span_block_boundaries(series, size):
    def build_columns(window):
        return {
            "total": F.sum("value").over(window),
            "since": F.min("time").over(window),
        }

    native_window = Window.partitionBy("key").orderBy("time").rowsBetween(1 - size, 0)
    expected = series.withColumns(build_columns(native_window)).collect()
    assert_rows(
        add_rolling_columns(series, ["key"], "block", "time", size, build_columns),
        expected,
    )


def test_rows_are_numbered_in_byte_order(spark):
    names = [
        f"{prefix}{i}"
        for prefix in ("", " ", "a", "Z", "é", "😀", "ｚ")
        for i in range(40)
    ]
    numbered_df = add_row_numbers(
        make_df(spark, "name string", zip(names)), ["name"], "no"
    )
    assert_rows(
        numbered_df, zip(sorted(names, key=str.encode), range(1, len(names) + 1))
    )


def test_sessions_span_midnight_and_multiple_days(spark):
    start = parse_ts("2020-01-01 23:50")
    step = timedelta(minutes=5)
    long_session_rows = [("a", start + step * i, float(i)) for i in range(600)]
    other_rows = [
        ("a", parse_ts("2020-01-01 23:44:59"), 1.0),
        ("b", parse_ts("2020-01-01 12:00"), 2.0),
        ("b", parse_ts("2020-01-01 12:03"), 3.0),
        ("b", parse_ts("2020-01-01 23:55"), 4.0),
        ("b", parse_ts("2020-01-02 00:05"), 5.0),
    ]
    df = make_df(
        spark,
        "key string, time timestamp_ntz, value double",
        long_session_rows + other_rows,
    )
    assert_rows(
        sessionize(df, ["key"], "time", "value", 5),
        [
            (
                "a",
                parse_ts("2020-01-01 23:44:59"),
                parse_ts("2020-01-01 23:44:59"),
                1,
                1.0,
            ),
            ("a", start, start + step * 599, 600, 599.0),
            ("b", parse_ts("2020-01-01 12:00"), parse_ts("2020-01-01 12:03"), 2, 3.0),
            ("b", parse_ts("2020-01-01 23:55"), parse_ts("2020-01-01 23:55"), 1, 4.0),
            ("b", parse_ts("2020-01-02 00:05"), parse_ts("2020-01-02 00:05"), 1, 5.0),
        ],
    )
