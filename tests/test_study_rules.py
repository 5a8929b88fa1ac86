"""Tests for cleaning, alignment and flagging rules, using inputs small enough to check by hand."""

from __future__ import annotations

import math
from datetime import date

from gridpanel.plans.market.daily import compute_daily_means
from gridpanel.plans.outages.cleaning import cleaned_outages
from gridpanel.plans.study.correlations import aggregate_outages_by_rainfall
from gridpanel.plans.study.features import FLAGS, with_flags
from gridpanel.plans.substations.matching import map_substations, build_station_index
from gridpanel.plans.weather.daily import city_weather
from gridpanel.plans.weather.quality import rejected_cities
from gridpanel.schemas import get_schema_ddl
from gridpanel.sources.weather_files import to_observations
from tests.support import assert_rows, parse_ts, make_df


def test_outages_require_substation_id_and_start_within_study_period(spark):
    valid_start = "2020/01/01 00:00:00"
    rows = [
        ("first", "2018/01/01 00:00:00", "2262/04/11 23:47:16"),
        ("last", "2024/12/31 00:00:00", "2262/04/11 23:47:17"),
        (" padded", valid_start, "2019/01/01 00:00:00"),
        ("too early", "2017/12/31 23:59:59", valid_start),
        ("too late", "2024/12/31 00:00:01", None),
        ("impossible", "2021/02/30 08:00:00", None),
        *(
            (blank_id, valid_start, valid_start)
            for blank_id in (None, "", " \t", "\xa0 ")
        ),
    ]
    columns = ("substationid", "starttime", "endtime")
    outages_df = make_df(
        spark,
        get_schema_ddl("outage_detail"),
        [dict(zip(columns, row)) for row in rows],
    )
    assert_rows(
        cleaned_outages(outages_df).select(*columns),
        [
            ("first", parse_ts("2018-01-01"), parse_ts("2262-04-11 23:47:16")),
            ("last", parse_ts("2024-12-31"), None),
            (" padded", parse_ts("2020-01-01"), parse_ts("2019-01-01")),
        ],
    )


def test_match_ties_resolve_to_lowest_numbered_market_station(spark):
    stations = [
        (1, "Fern", "Abroad"),
        (2, "Fern", "west"),
        (4, "Fern", "East"),
        (3, "FERN ", "West"),
    ]
    regions = [("R3", "a", "West"), ("R2", "b", "West"), ("R1", "c", "East")]
    station_index = build_station_index(
        make_df(spark, get_schema_ddl("substation_gazetteer"), stations),
        make_df(spark, get_schema_ddl("market_regions"), regions),
    )
    substations_df = make_df(
        spark, "substationid string", [("H12_FERN",), ("H12_FERN",), ("--",)]
    )
    assert_rows(
        map_substations(substations_df, station_index),
        [("H12_FERN", "FERN ", "West", "R2", 90), ("--", "FERN ", "West", "R2", 0)],
    )


def test_city_weather_requires_all_three_measures_and_valid_dates(spark):
    readings_by_file = {
        "port_ash_minTemp.csv": [
            (1, 10.0),
            (2, 99.0),
            (3, 50.0),
            (9, 16.0),
            (3, math.nan),
        ],
        "PORT_ASH_MAXTEMP.CSV": [(1, None), (2, 99.0), (3, 30.0), (9, None)],
        "port_ash_rainfall.csv": [(1, 0.0), (3, 1.0), (9, 2.0)],
        "elm_minTemp.csv": [(1, 1.0), (32, 1.0)],
        "elm_maxTemp.csv": [(1, 1.0)],
        "elm_rainfall.csv": [(1, 1.0)],
        "oak_rainfall.csv": [(1, 1.0)],
    }
    rows = [
        (file_name, line_no, 1, 2020, 1, *reading)
        for file_name, readings in readings_by_file.items()
        for line_no, reading in enumerate(readings)
    ]
    observations_df = to_observations(
        make_df(spark, get_schema_ddl("weather_readings"), rows)
    )
    assert_rows(
        city_weather(observations_df),
        [
            ("port_ash", date(2020, 1, 1), 10, None, 0),
            ("port_ash", date(2020, 1, 3), 13, 30, 1),
            ("port_ash", date(2020, 1, 9), 16, 30, 2),
        ],
    )
    assert_rows(
        rejected_cities(observations_df),
        [("elm", "bad_date"), ("oak", "missing_measure")],
    )


def test_daily_means_treat_midnight_as_start_of_day(spark):
    rows = [
        (parse_ts("2020-01-01 23:55"), "R1", 10.0),
        (parse_ts("2020-01-01 23:55"), "R1", math.nan),
        (parse_ts("2020-01-02"), "R1", None),
        (parse_ts("2020-01-02"), None, 1.0),
        (None, "R1", 1.0),
    ]
    prices_df = make_df(
        spark, "settlementdate timestamp_ntz, regionid string, rrp double", rows
    )
    expected = [(date(2020, 1, 1), "R1", 10), (date(2020, 1, 2), "R1", None)]
    assert_rows(compute_daily_means(prices_df, ["rrp"]), expected)


def test_flags_are_non_null_and_rainfall_bins_are_nullable(spark):
    rows = [
        (1, 36.0, None, None),
        (2, 36.0, 0.0, 4),
        (9, 36.0, 5.0, None),
        (10, None, 250.0, 1),
    ]
    schema = "obs_date date, regionid string, maxtemp double, rainfall double, outage_count bigint"
    panel_df = make_df(
        spark, schema, [(date(2020, 1, day), "R1", *values) for day, *values in rows]
    )
    assert_rows(
        with_flags(panel_df).select("rainfall", "rainfall_bin", *FLAGS),
        [
            (None, None, False, False, False, False),
            (0, "0-5", True, False, False, False),
            (5, "5-10", False, True, False, True),
            (250, None, True, False, True, True),
        ],
    )
    empty_bins = [(bin_no, 0, 0, None) for bin_no in range(3, 10)]
    bins_df = aggregate_outages_by_rainfall(panel_df).drop("rainfall_bin")
    assert_rows(bins_df, [(1, 1, 1, 4), (2, 1, 0, None), *empty_bins])
