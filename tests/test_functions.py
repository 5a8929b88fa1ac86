from __future__ import annotations

import csv
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridpanel.functions import csv_fields, numbers, similarity, text, times
from tests import brute_force
from tests.support import parse_ts, make_df


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"place int, x {data_type}", enumerate(values)).select(
        "place", expression
    )
    return [value for _, value in sorted(df.collect())]


def test_parse_timestamp_requires_exact_format(spark):
    cases = {
        "2020/02/29 23:59:59": parse_ts("2020-02-29 23:59:59"),
        "2020/10/04 02:30:00": parse_ts("2020-10-04 02:30"),
        "9999/12/31 00:00:00": parse_ts("9999-12-31"),
        "2021/02/30 08:00:00": None,
        "2020/01/01 24:00:00": None,
        "2020/01/01 00:00:60": None,
        "0000/01/01 00:00:00": None,
        "2020/1/1 0:00:00": None,
        "2020-01-01 00:00:00": None,
        " 2020/01/01 00:00:00": None,
        "2020/01/01 00:00:00\n": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, "string", cases, times.parse_timestamp(F.col("x"))) == list(
        cases.values()
    )


def test_invalid_dates_are_null(spark):
    parts = [
        [2020, 2, 29],
        [1, 1, 1],
        [2021, 2, 29],
        [0, 1, 1],
        [10000, 1, 1],
        [2020, None, 1],
    ]
    date_expr = times.date_from_parts(*(F.col("x")[index] for index in range(3)))
    assert evaluate(spark, "array<int>", parts, date_expr) == [
        date(2020, 2, 29),
        date(1, 1, 1),
        *[None] * 4,
    ]


def test_durations_ignore_daylight_saving(spark):
    dst_transition_df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(parse_ts("2020-10-04 02:30"), parse_ts("2020-10-04 04:00:30"))],
    )
    assert tuple(
        dst_transition_df.select(
            times.minutes_between("a", "b"), times.minutes_between("b", "a")
        ).first()
    ) == (90.5, -90.5)


def test_interval_end_is_inclusive_at_half_hour_boundary(spark):
    cases = {
        parse_ts("2020-10-04 02:30"): parse_ts("2020-10-04 02:30"),
        parse_ts("2020-01-01 10:30:00.000001"): parse_ts("2020-01-01 11:00"),
        parse_ts("2020-01-01 23:35"): parse_ts("2020-01-02"),
        parse_ts("1969-12-31"): parse_ts("1969-12-31"),
    }
    assert evaluate(spark, "timestamp_ntz", cases, times.interval_end("x", 30)) == list(
        cases.values()
    )


def test_bins_include_only_their_lower_edge(spark):
    values = [-1.0, 0.0, 5.0, 249.9, 250.0, None, math.nan]
    assert evaluate(spark, "double", values, numbers.bin_number("x", [0, 5, 250])) == [
        None,
        1,
        2,
        2,
        None,
        None,
        None,
    ]
    assert evaluate(
        spark, "double", values, numbers.bin_number("x", [0, math.inf])
    ) == [
        None,
        1,
        1,
        1,
        1,
        None,
        None,
    ]


def test_is_above_returns_false_for_null_and_nan(spark):
    values = [35.0, 35.1, None, math.nan]
    assert evaluate(spark, "double", values, numbers.is_above("x", 35)) == [
        False,
        True,
        False,
        False,
    ]


def test_normalize_text_keeps_only_ascii_letters_and_digits(spark):
    names = [" Mt_Alder-2 ", "Évrøn Côte", "--", None]
    assert evaluate(spark, "string", names, text.normalize_text("x")) == [
        "mtalder2",
        "vrncte",
        "",
        "",
    ]


def test_parse_text_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('ab ,"\\\né', k=rng.randint(0, 5)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(500)
    ]
    records.append(['say ""' * 20_000, "end"])
    lines = []
    writer = csv.writer(type("Lines", (), {"write": lines.append}))
    writer.writerows(records)
    parsed = evaluate(
        spark,
        "string",
        [line[:-1] for line in lines],
        F.expr(csv_fields.parse_text_fields("x")),
    )
    assert parsed == [[field or None for field in record] for record in records]


def test_parse_numeric_field_accepts_only_finite_decimals(spark):
    cases = {"1.5": 1.5, '"-2"': -2.0, " 3 ": 3.0, "1e3": 1000.0, ".5": 0.5}
    cases |= dict.fromkeys(
        ["", "N/A", "nan", "NaN", "inf", "1d", "0x1p3", "-", "1.2.3", '"1,5"', None]
    )
    cases |= dict.fromkeys(
        ['1"2', '"3""4"', '5"', '"6', "1e999", '"-1e999"', "9" * 400]
    )
    assert evaluate(
        spark, "string", cases, F.expr(csv_fields.parse_numeric_field("x"))
    ) == list(cases.values())


def test_weighted_scores_of_typical_codes(spark):
    pairs_df = make_df(
        spark,
        "a string, b string",
        [("mtalder", "mountalder"), ("h12fern", "fern"), ("", "fern")],
    )
    assert sorted(
        row[0] for row in pairs_df.select(similarity.weighted_score("a", "b")).collect()
    ) == [0, 82, 90]


@pytest.mark.parametrize(
    ("scorer", "slow_score"),
    [
        (similarity.WEIGHTED, brute_force.weighted_score),
        (similarity.EDIT_DISTANCE, brute_force.edit_score),
    ],
    ids=["weighted", "edit"],
)
def test_scores_match_brute_force_and_respect_upper_bound(spark, scorer, slow_score):
    rng = random.Random(2)
    lengths = [*range(18), *range(18), 31, 32, 33, 63, 64, 65, 100]
    pairs = [
        ["".join(rng.choices("abcd1", k=rng.choice(lengths))) for _ in "ab"]
        for _ in range(1500)
    ]
    rows = [
        (a, b, sum(min(a.count(char), b.count(char)) for char in set(a)))
        for a, b in pairs
    ]
    upper_bound_sql = scorer.ceiling(
        "shared", "least(length(a), length(b))", "greatest(length(a), length(b))"
    )
    scored_df = make_df(spark, "a string, b string, shared int", rows).select(
        "a", "b", scorer.score("a", "b"), F.expr(upper_bound_sql)
    )
    for a, b, score, upper_bound in scored_df.collect():
        assert score == slow_score(a, b) <= upper_bound, (a, b)
