from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from gridpanel.operators import intervals
from tests.support import assert_rows, parse_ts, make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "key string, member int, opens timestamp_ntz, closes timestamp_ntz"
ORIGIN = parse_ts("2020-01-20")
TICK = timedelta(hours=3)


def generate_events():
    """Yield events on a coarse time grid so that many are adjacent, coincide or end at midnight."""
    rng = random.Random(6)
    for _ in range(250):
        start = ORIGIN + TICK * rng.randrange(900)
        duration_ticks = rng.choice([-9, -1, 0, 1, 1, 2, 3, 8, 20] * 5 + [400])
        yield rng.choice("aaabc"), rng.randrange(
            25
        ), start, start + TICK * duration_ticks


EVENTS = list(generate_events())


def get_active_members():
    members = defaultdict(set)
    for key, member, start, end in EVENTS:
        for tick in range((end - start) // TICK):
            members[key, start + TICK * tick].add(member)
    return members


@pytest.fixture
def events(spark):
    return make_df(spark, SCHEMA, [*EVENTS, *EVENTS[:20], ("a", 0, ORIGIN, None)])


def test_expand_intervals_splits_duration_evenly_across_days(spark):
    rows = [
        ("three days", 0, parse_ts("2020-01-01 23:00"), parse_ts("2020-01-03 01:00")),
        ("to midnight", 0, parse_ts("2020-01-01 22:00"), parse_ts("2020-01-02")),
        ("reversed", 0, parse_ts("2020-01-01 10:00"), parse_ts("2020-01-01 09:00")),
        ("earlier date", 0, parse_ts("2020-01-02"), parse_ts("2020-01-01 23:59")),
        ("open", 0, parse_ts("2020-01-01"), None),
    ]
    expanded_df = intervals.expand_intervals(
        make_df(spark, SCHEMA, rows), "opens", "closes"
    )
    assert_rows(
        expanded_df.select("key", "obs_date", "day_count", "duration_minutes"),
        [
            *(("three days", date(2020, 1, day), 3, 520) for day in (1, 2, 3)),
            *(("to midnight", date(2020, 1, day), 2, 60) for day in (1, 2)),
            ("reversed", date(2020, 1, 1), 1, -60),
        ],
    )


def test_daily_totals_match_aggregated_expanded_rows(events):
    expanded_df = intervals.expand_intervals(events, "opens", "closes")
    expected_df = expanded_df.groupBy("obs_date", "key").agg(
        F.count("*"), F.sum("duration_minutes")
    )
    spans_df = intervals.aggregate_day_spans(
        events, ["key", "member"], "opens", "closes"
    )
    assert_rows(intervals.daily_totals(spans_df, ["key"]), expected_df.collect())


def test_coverage_counts_overlaps_once(events):
    tick_counts = Counter(
        (key, instant.date()) for key, instant in get_active_members()
    )
    expected = [(key, day, 180.0 * count) for (key, day), count in tick_counts.items()]
    assert_rows(intervals.daily_coverage(events, ["key"], "opens", "closes"), expected)


def test_peak_overlap_counts_each_member_once(events):
    expected = []
    for key in "abc":
        timeline = {
            instant: members
            for (event_key, instant), members in get_active_members().items()
            if event_key == key
        }
        peak_at = max(sorted(timeline), key=lambda instant: len(timeline[instant]))
        expected.append(
            (key, len(set.union(*timeline.values())), len(timeline[peak_at]), peak_at)
        )
    assert_rows(
        intervals.peak_overlap(events, "key", "member", "opens", "closes"), expected
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_peak_overlap_handles_nulls_duplicates_and_adjacent_intervals(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(intervals, "_MAX_STRETCHES_A_MONTH", 1)
    day1 = parse_ts("2020-01-31")
    day2 = parse_ts("2020-02-01")
    day3 = parse_ts("2020-02-02")
    rows = [
        *(("touching", member, day2, day3) for member in (1, 2)),
        *(("touching", member, day3, day3 + TICK) for member in (3, 4)),
        ("month end", 1, day1, day2),
        ("month end", 2, day2, day3),
        *[("repeated", 1, day1, end) for end in (day2, day3, day1 + TICK)] * 3,
        ("repeated", 2, day2 + TICK, day3),
        *(("null member", member, day1, day3) for member in (None, None, 1)),
        (None, 1, day1, day3),
        *(("never open", 1, day2, end) for end in (day1, day2, None)),
        ("never open", 1, None, day3),
    ]
    columns = "key", "member", "opens", "closes"
    assert_rows(
        intervals.peak_overlap(make_df(spark, SCHEMA, rows), *columns),
        [
            ("touching", 4, 2, day2),
            ("month end", 2, 1, day1),
            ("repeated", 2, 2, day2 + TICK),
            ("null member", 1, 2, day1),
        ],
    )
    assert_rows(intervals.peak_overlap(make_df(spark, SCHEMA, []), *columns), [])


def peak_shuffles_by_month(events_df):
    peaks_df = intervals.peak_overlap(events_df, "key", "member", "opens", "closes")
    plan = re.sub(
        r"#\d+L?", "", peaks_df._jdf.queryExecution().executedPlan().toString()
    )
    return re.findall(r"Exchange hashpartitioning\((key, month.*?), \d+\)", plan)


def test_peak_overlap_shuffles_intervals_by_month_only_once(events):
    assert peak_shuffles_by_month(events) == ["key, month"]


def test_peak_overlap_preaggregates_skewed_month_by_instant(events, monkeypatch):
    monkeypatch.setattr(intervals, "_MAX_STRETCHES_A_MONTH", 1)
    assert peak_shuffles_by_month(events) == ["key, month", "key, month, instant"]


def test_summarize_within_excludes_readings_at_interval_start(spark):
    rng = random.Random(7)
    valid_readings = [
        (rng.choice("ab"), ORIGIN + TICK * rng.randrange(900), rng.uniform(-50, 9000))
        for _ in range(800)
    ]
    invalid_readings = [
        ("a", EVENTS[0][3], math.nan),
        ("a", ORIGIN, None),
        ("a", None, 1.0),
        (None, ORIGIN, 1.0),
    ]
    readings_df = make_df(
        spark,
        "key string, time timestamp_ntz, x double",
        valid_readings + invalid_readings,
    )
    spans = [*EVENTS, (None, 0, ORIGIN - TICK, ORIGIN + TICK)]
    expected = []
    for key, member, start, end in spans:
        values = [
            x
            for reading_key, time, x in valid_readings
            if reading_key == key and start < time <= end
        ]
        expected.append(
            (key, member, start, end, len(values), fmean(values) if values else None)
        )
    result_df = intervals.summarize_within(
        make_df(spark, SCHEMA, spans),
        readings_df,
        "key",
        "opens",
        "closes",
        "time",
        "x",
    )
    assert_rows(result_df, expected)
