"""Tests for estimates and models on synthetic data with known results, including edge cases."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from itertools import product

import pytest

from gridpanel import jobs
from tests.support import assert_rows, parse_ts, write_tables


def make_weather_rows(city, days):
    """Unpivot ``(date, mintemp, maxtemp, rainfall)`` tuples into ``weather_readings`` rows."""
    return [
        (f"{city}_{measure}.csv", line_no, 1, day.year, day.month, day.day, reading)
        for line_no, (day, *readings) in enumerate(days)
        for measure, reading in zip(("minTemp", "maxTemp", "rainfall"), readings)
    ]


def test_approx_distinct_distinguishes_nulls_and_merges_across_months(spark, tmp_path):
    equipment_keys = [("A", None), (None, "A"), (None, None), ("A", "")]
    rows = [
        (outage_id, f"S{outage_id}", *equipment_key, f"2020/{month:02}/01 00:00:00")
        for outage_id, equipment_key, month in product(
            range(8000), equipment_keys, (1, 2)
        )
    ]
    estimates_df = jobs.approx_distinct_outages(
        spark, write_tables(tmp_path, outage_detail=rows)
    )
    actual = {label: counts for label, *counts in estimates_df.collect()}
    row_counts = {"2020-01": 32_000, "2020-02": 32_000, "2020": 64_000, "all": 64_000}
    distinct_counts = [pytest.approx(count, rel=0.05) for count in (8000, 32_000)]
    assert actual == {
        label: [count, *distinct_counts] for label, count in row_counts.items()
    }


def test_approx_percentiles_stay_accurate_beyond_sketch_capacity(spark, tmp_path):
    prices = [*random.Random(11).sample(range(1, 60_001), 60_000), None, math.nan]
    rows = [
        {"settlementdate": parse_ts("2020-01-31 23:55"), "regionid": "R1", "rrp": x}
        for x in prices
    ]
    estimates_df = jobs.approx_price_quantiles(
        spark, write_tables(tmp_path, dispatch_price=rows)
    )
    assert sorted(map(tuple, estimates_df.collect())) == [
        ("R1", "2020-01", pct, 60_000, pytest.approx(600 * pct, abs=300))
        for pct in (25, 50, 75, 90, 99)
    ]


@pytest.mark.parametrize("kinds", [1, 4])
def test_clustering_recovers_well_separated_regimes_without_rainfall(
    spark, tmp_path, kinds
):
    start_date = date(2020, 1, 1)
    regimes = {
        start_date + timedelta(offset): offset % kinds + 1 for offset in range(120)
    }
    jitter = 0.01 * (kinds - 1)
    days = [
        (day, 5.0 * r, 10 * r + jitter * day.day, -1.0) for day, r in regimes.items()
    ]
    incomplete_day = (start_date - timedelta(1), math.nan, 20.0, 0.0)
    data_dir = write_tables(
        tmp_path, weather_readings=make_weather_rows("elm", [incomplete_day, *days])
    )
    expected = [("elm", day, regime) for day, regime in regimes.items()]
    assert_rows(jobs.weather_regime_clusters(spark, data_dir), expected)


def test_demand_model_recovers_known_coefficients(spark, tmp_path):
    start_date = parse_ts("2023-12-01")
    max_temps = {
        start_date + timedelta(offset): 15.0 + offset * 7 % 23 for offset in range(35)
    }
    records = []
    for (day, t), hour in product(max_temps.items(), (0, 5, 13, 20)):
        angle = 2 * math.pi * hour / 24
        demand = 900 - 8 * t + t * t - 50 * (day.weekday() >= 5) + 30 * math.sin(angle)
        time = day + timedelta(hours=hour)
        residual = 7 * (day.year == 2024)
        records.append(
            {"settlementdate": time, "regionid": "R1", "totaldemand": demand + residual}
        )
    data_dir = write_tables(
        tmp_path,
        region_summary=[
            *records,
            records[0] | {"totaldemand": math.nan},
            {"regionid": "R1"},
        ],
        weather_readings=make_weather_rows(
            "elm", [(day, 0.0, t, 0.0) for day, t in max_temps.items()]
        ),
        market_regions=[("R1", "elm", "East")],
    )
    (model,) = jobs.demand_temperature_model(spark, data_dir).collect()
    assert model[1:] == pytest.approx((900, -8, 1, -50, 30, 0, 124, 16, 7), abs=1e-6)


def test_holdout_prices_do_not_leak_into_spike_model(spark, tmp_path):
    def predict_probabilities(holdout_price):
        intervals = [
            {
                "settlementdate": parse_ts(f"{year}-06-01")
                + timedelta(minutes=5 * load),
                "regionid": "R1",
                "totaldemand": float(load),
                "availablegeneration": {0: 0.0, 99: 0.001}.get(load, 100.0),
                "rrp": (
                    holdout_price
                    if year == 2024
                    else 50.0 + 900 * (load > 80 and load % 4 > 0)
                ),
            }
            for year, load in product((2023, 2024), range(100))
        ]
        folder = tmp_path / str(holdout_price)
        data_dir = write_tables(
            folder, dispatch_price=intervals, region_summary=intervals
        )
        scored = sorted(jobs.price_spike_classifier(spark, data_dir).collect())
        return [row.spike_probability for row in scored]

    baseline = predict_probabilities(10.0)
    assert baseline == predict_probabilities(5000.0) == sorted(baseline)
    assert len(baseline) == 99 and 0 < baseline[0] < 0.01 and 0.9 < baseline[-1] < 1


def test_holdout_labels_do_not_leak_into_match_model(spark, tmp_path):
    prefixes = ("Bal", "Bor", "Cam", "Cel")
    suffixes = ("field", "haven", "ridge", "stow", "wick")
    names = [prefix + suffix for prefix, suffix in product(prefixes, suffixes)]
    station_by_code = {
        f"K{station_no}_"
        + "".join(
            letter for letter in name.upper() if letter not in "AEIOU"
        ): station_no
        for station_no, name in enumerate(names)
    }

    def predict_matches(label_offset):
        is_holdout = {
            code: station_no % 3 == 0 for code, station_no in station_by_code.items()
        }
        data_dir = write_tables(
            tmp_path / str(label_offset),
            outage_detail=[
                (1, code, None, None, "2020/01/01 00:00:00") for code in station_by_code
            ],
            substation_gazetteer=[
                (station_no, name, "East")
                for station_no, name in enumerate([*names, None])
            ],
            market_regions=[("R1", "elm", "East")],
            checked_substations=[
                (code, station_no + label_offset * is_holdout[code], is_holdout[code])
                for code, station_no in station_by_code.items()
            ],
        )
        return sorted(jobs.learned_substation_match(spark, data_dir).collect())

    baseline = predict_matches(0)
    assert baseline == predict_matches(1)
    assert {row.substationid: row.station_no for row in baseline} == station_by_code
