"""Test mapping corrections, turnover and price separation against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from gridpanel import jobs
from gridpanel.plans.market.separation import compute_price_gaps
from gridpanel.plans.substations import corrections
from tests.support import assert_rows, parse_ts, make_df, write_tables

FIRST, SECOND = date(2020, 1, 1), date(2020, 1, 2)


def make_outage(substation_id: str, start: str, end: str) -> dict:
    times = {"starttime": f"2020/01/{start}:00:00", "endtime": f"2020/01/{end}:00:00"}
    return {"outageid": 1, "substationid": substation_id} | times


NETWORK_TABLES = {
    "market_regions": [
        ("E1", "elm", "East"),
        ("W2", "ash", "West"),
        ("W1", "oak", "West"),
    ],
    "substation_gazetteer": [
        (1, "Fern", "East"),
        (2, "Moss", "West"),
        (3, "Reed", "East"),
        (4, "Palm", "Abroad"),
    ],
    "outage_detail": [
        *[make_outage("FERN", "01 23", "02 01")] * 2,
        make_outage("REED", "01 10", "01 11"),
        make_outage("MOSS", "01 10", "01 13"),
    ],
    "checked_substations": [
        ("FERN", 2, True),
        ("REED", 1, False),
        ("MOSS", 4, False),
        ("fern", 2),
    ],
}


def test_corrections_reassign_outages_and_are_idempotent(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, **NETWORK_TABLES)
    output_dir = str(tmp_path / "out")
    jobs.substation_region_mapping(spark, data_dir, output_dir)
    jobs.outages_daily(spark, data_dir, output_dir)
    monkeypatch.delattr(corrections, "map_substations")
    expected_tables = {
        "corrected_mapping": [
            ("FERN", "Moss", "West", "W1", None, True),
            ("REED", "Fern", "East", "E1", None, True),
            ("MOSS", "Moss", "West", "W1", 100, False),
        ],
        "restated_daily_outages": [
            (FIRST, "E1", 1, 60),
            (FIRST, "W1", 3, 300),
            (SECOND, "W1", 2, 120),
        ],
        "unapplied_corrections": [
            ("MOSS", 4, "not_a_market_station"),
            ("fern", 2, "code_not_in_mapping"),
        ],
    }
    for _ in range(2):
        assert_rows(
            jobs.apply_mapping_corrections(spark, data_dir, output_dir),
            [
                (FIRST, "E1", 3, 180, 1, 60, 0, 2),
                (FIRST, "W1", 1, 180, 3, 300, 2, 0),
                (SECOND, "E1", 2, 120, None, None, 0, 2),
                (SECOND, "W1", None, None, 2, 120, 2, 0),
            ],
        )
        for name, rows in expected_tables.items():
            assert_rows(spark.read.parquet(f"{output_dir}/{name}"), rows)


def test_rejects_daily_outages_built_from_different_history(spark, tmp_path):
    old_data_dir = write_tables(
        tmp_path / "a", **NETWORK_TABLES | {"outage_detail": []}
    )
    jobs.outages_daily(spark, old_data_dir, str(tmp_path))
    new_data_dir = write_tables(tmp_path / "b", **NETWORK_TABLES)
    with pytest.raises(Exception, match="not those of this history"):
        jobs.apply_mapping_corrections(spark, new_data_dir, str(tmp_path))


def test_turnover_counts_each_interval_once(spark, tmp_path):
    def make_record(minute: int, **measures: float) -> dict:
        return {
            "settlementdate": parse_ts(f"2020-01-01 00:{minute}"),
            "regionid": "R1",
        } | measures

    prices = [
        make_record(10, rrp=10.0, raiseregrrp=3.0),
        make_record(10, rrp=30.0),
        make_record(15, rrp=-4.0),
    ]
    prices += [make_record(20, rrp=math.nan), make_record(25, rrp=999.0)]
    volumes = [make_record(10, totaldemand=36.0, raisereglocaldispatch=0.0)] * 2
    volumes += [make_record(15, totaldemand=12.0), make_record(20, totaldemand=999.0)]
    data_dir = write_tables(tmp_path, dispatch_price=prices, region_summary=volumes)
    assert_rows(
        jobs.market_turnover(spark, data_dir),
        [
            ("R1", "2020-01", "energy", 2, 4, 56, 8, 14),
            ("R1", "2020-01", "raisereg", 1, 0, 0, 3, None),
        ],
    )


def test_price_gaps_are_computed_only_when_both_regions_have_prices(spark):
    rows = [
        *(("B", day, 10.0, day) for day in (1, 2, 3, 4)),
        *(
            ("a", day, price, 0)
            for day, price in ((1, 10.0), (2, 20.0), (3, -10.0), (4, None))
        ),
        ("C", 1, 10.0000001, 0),
    ]
    schema = (
        "regionid string, settlementdate timestamp_ntz, rrp double, open_bookings long"
    )
    timestamped_rows = [
        (region, parse_ts(f"2020-01-0{day}"), *rest) for region, day, *rest in rows
    ]
    assert_rows(
        compute_price_gaps(make_df(spark, schema, timestamped_rows)),
        [
            ("B", "a", 2020, 3, 10, 20 / 3, 10, 10, 18, 1),
            ("B", "C", 2020, 1, 10, 10.0000001, 0, 0, 0, None),
            ("C", "a", 2020, 1, 10.0000001, 10, 0, 0, 0, None),
        ],
    )
