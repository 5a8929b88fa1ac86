"""End-to-end job tests on a small synthetic market dataset with hand-calculated results."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridpanel import jobs
from tests.support import assert_rows, parse_ts, make_landed_lines, report, write_tables


def january(day: int) -> date:
    return date(2020, 1, day)


def make_outage(
    outage_id,
    substation_id,
    day,
    hours,
    status=None,
    actual_times=(None, None),
    changed=None,
) -> dict:
    def format_ts(time):
        return time and f"2020/01/{day:02} {time}:00"

    planned_fields = {
        "starttime": format_ts("10:00"),
        "endtime": format_ts(f"{10 + hours}:00"),
    }
    actual_fields = {
        "actual_starttime": format_ts(actual_times[0]),
        "actual_endtime": format_ts(actual_times[1]),
    }
    base_fields = {
        "outageid": outage_id,
        "substationid": substation_id,
        "outagestatuscode": status,
    }
    return (
        base_fields
        | planned_fields
        | actual_fields
        | {"lastchanged": format_ts(changed)}
    )


def make_dispatch_record(day, time, region_id="R1", **values) -> dict:
    return {
        "settlementdate": parse_ts(f"2020-01-{day:02} {time}"),
        "regionid": region_id,
        **values,
    }


def make_readings(
    file_stem: str, values_by_day: dict[int, float | None]
) -> list[tuple]:
    return [
        (f"{file_stem}.csv", day, 1, 2020, 1, day, value)
        for day, value in values_by_day.items()
    ]


def read_in_file_order(table_dir: Path, *columns: str) -> list[tuple]:
    parts = (
        pq.read_table(part, columns=list(columns))
        for part in sorted(table_dir.glob("part-*"))
    )
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write input tables covering four days in one region and return their directory.

    ======== == === === ===
    day       1   2   3   4
    outages   1   2   3   -
    minutes  60 240 540   -
    rainfall  0  10  20  50
    maxtemp  30  20  10  20
    price    10  20  30  50
    demand    4   3   2   0
    ======== == === === ===
    """
    days = (1, 2, 3, 4)
    return write_tables(
        tmp_path_factory.mktemp("market"),
        market_regions=[("R1", "elm", "East")],
        substation_gazetteer=[(1, "Fern", "East")],
        outage_detail=[
            make_outage(4, "FERN", 3, 3, "OFF", ("10:30", "14:00")),
            make_outage(4, "XYZ", 3, 3, "OFF"),
            make_outage(3, "FERN", 3, 3, None, ("12:00", "11:00")),
            make_outage(1, "FERN", 1, 1, "OFF", ("10:00", "10:50")),
            make_outage(2, "FERN", 2, 2, None, ("10:10", "12:20"), changed="09:00"),
            make_outage(2, "FERN", 2, 2, None, ("15:00", "23:00")),
        ],
        weather_readings=[
            *make_readings("elm_minTemp", dict.fromkeys(days, 5.0)),
            *make_readings("elm_maxTemp", dict(zip(days, (30.0, 20.0, 10.0, 20.0)))),
            *make_readings("elm_rainfall", dict(zip(days, (0.0, 10.0, 20.0, 50.0)))),
            *make_readings("oak_rainfall", {1: 1.0, 2: None, 5: 2.0, 6: math.nan}),
        ],
        dispatch_price=[
            *(
                make_dispatch_record(day, "12:00", rrp=rrp)
                for day, rrp in zip(days, (10.0, 20.0, 30.0, 50.0))
            ),
            make_dispatch_record(1, "12:00", rrp=math.nan),
            make_dispatch_record(1, "12:00", None, rrp=99.0),
        ],
        trading_price=[
            make_dispatch_record(1, "11:35", rrp=10.01),
            make_dispatch_record(2, "12:00", rrp=20.02),
            make_dispatch_record(3, "12:05", rrp=30.0),
        ],
        region_summary=[
            make_dispatch_record(d, "12:00", totaldemand=x)
            for d, x in zip(days, (4, 3, 2, 0))
        ],
        report_archives=[
            (f"PUBLIC_DVD_{name}", None, b"")
            for name in (
                "DISPATCHPRICE_201801010000_1.zip",
                "DISPATCHPRICE_201801010000_2.zip",
                "PREDISPATCHPRICE_D_201801010000_1.zip",
                "PREDISPATCHREGIONSUM_201801010000_1.zip",
                "TRADINGPRICE_201801010000_1.part",
            )
        ],
        landed_lines=make_landed_lines(
            {
                "TRADINGPRICE/a.csv": report("RRP,ROP,RRP"),
                "TRADINGPRICE/b.CSV": report(',"NEW",RRP', line_end="\r\n"),
                "TRADINGPRICE/c.txt": report("OTHER"),
                "NETWORK_OUTAGESTATUSCODE.CSV": report(
                    "OUTAGESTATUSCODE,DESCRIPTION", "OFF,Ended"
                ),
            }
        ),
    )


# Maps each job name to (SQL filter on its output, expected rows).
EXPECTED_RESULTS = {
    "missing_archive_months": (
        "month_label = '2018-01'",
        [
            (dataset, "2018-01")
            for dataset in (
                "DISPATCHREGIONSUM",
                "TRADINGPRICE",
                "PREDISPATCHPRICESENSITIVITIE",
                "PREDISPATCHREGIONSUM",
            )
        ],
    ),
    "market_month_coverage": (
        "table_name = 'dispatch_price' AND month_label IN ('2020-01', '2020-02')",
        [
            ("dispatch_price", "R1", "2020-01", 5, 4, 4, 1),
            ("dispatch_price", "R1", "2020-02", 0, 0, 0, 0),
        ],
    ),
    "report_schema_drift": (
        "true",
        [
            ("TRADINGPRICE", "RRP", 2, 0, 5, 7),
            ("TRADINGPRICE", "ROP", 1, 1, 6, 6),
            ("TRADINGPRICE", "NEW", 1, 1, 6, 6),
        ],
    ),
    "dispatch_trading_reconciliation": (
        "day(half_hour_end) < 4",
        [
            ("R1", parse_ts("2020-01-01 12:00"), 10, 10.01, "agree"),
            ("R1", parse_ts("2020-01-02 12:00"), 20, 20.02, "differ"),
            ("R1", parse_ts("2020-01-03 12:00"), 30, None, "dispatch_only"),
            ("R1", parse_ts("2020-01-03 12:30"), None, 30, "trading_only"),
        ],
    ),
    "price_demand_correlation": ("true", [("R1", "summer", 4, 27.5, 2.25, -1)]),
    "outage_status_summary": (
        "true",
        [(2020, "OFF", "Ended", 3, 2, 420), (2020, None, None, 3, 2, 420)],
    ),
    "substation_weather_sensitivity": (
        "true",
        [
            ("FERN", "R1", 4, 4, -30 / math.sqrt(2 * 1400), -10 / math.sqrt(2 * 200)),
            ("XYZ", "R1", 4, 1, 0, -10 / math.sqrt(0.75 * 200)),
        ],
    ),
    "weather_gap_report": ("true", [("oak", "rainfall", january(2), january(4), 3, 2)]),
    "city_heavy_rain_days": ("true", [("elm", 2020, 41, 4, 1, 50)]),
    "panel_missingness": (
        "column_name IN ('rainfall', 'outage_count', 'rop_x')",
        [
            (column, "R1", "2020-01", 4, missing_count, missing_count / 4)
            for column, missing_count in (
                ("rainfall", 0),
                ("outage_count", 1),
                ("rop_x", 4),
            )
        ],
    ),
    "monthly_region_trends": ("true", [("2020-01", "R1", 6, 27.5, 2.25)]),
    "seasonal_correlation": (
        "col_a = 'outage_count' AND col_b IN ('mintemp', 'maxtemp', 'rainfall')",
        [
            (
                season,
                "outage_count",
                column,
                *((3, r) if season == "summer" else (0, None)),
            )
            for season in ("summer", "winter")
            for column, r in (("mintemp", None), ("maxtemp", -1), ("rainfall", 1))
        ],
    ),
    "outage_price_lag_correlation": (
        "true",
        [("R1", 1, 3, 30 / math.sqrt(2 * 1400 / 3)), ("R1", 2, 2, 1)],
    ),
    "price_by_outage_severity": (
        "true",
        [(True, 390, 1, 30, 30, 30, 30, 30, 0), (False, 390, 3, 15, 20, 35, 10, 50, 0)],
    ),
    "region_match_exposure": ("true", [("R1", 2, 1, 6, 1, 1 / 6)]),
    "interval_panel": (
        "true",
        [
            ("R1", parse_ts("2020-01-01 12:00"), 10, 4, None, 5, 30, 0, 0, 0),
            ("R1", parse_ts("2020-01-02 12:00"), 20, 3, None, 5, 20, 10, 1, 1),
            ("R1", parse_ts("2020-01-03 12:00"), 30, 2, None, 5, 10, 20, 2, 2),
            ("R1", parse_ts("2020-01-04 12:00"), 50, 0, None, 5, 20, 50, 0, 0),
        ],
    ),
    "outage_plan_vs_actual": ("true", [("R1", "2020-01", 5, 3, 360, 390, 10, 20, 52)]),
    "weather_event_study": (
        "measure = 'rrp_x' AND day_offset BETWEEN -1 AND 1",
        [
            ("R1", "heavy_rain", -1, "rrp_x", 1, 1, 30, 20),
            ("R1", "heavy_rain", 0, "rrp_x", 1, 1, 50, 20),
            ("R1", "heavy_rain", 1, "rrp_x", 1, 0, None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, market, name):
    row_filter, expected = EXPECTED_RESULTS[name]
    assert_rows(getattr(jobs, name)(spark, market).filter(row_filter), expected)


def test_weather_jobs_write_output_tables(spark, market, tmp_path):
    jobs.weather_daily(spark, market, str(tmp_path))
    jobs.validate_weather_cities(spark, market, str(tmp_path))
    expected = [("R1", rainfall) for rainfall in (0, 10, 20, 50)]
    for table in ("regional_weather", "city_weather/series=elm"):
        assert_rows(
            read_in_file_order(tmp_path / table, "regionid", "rainfall"), expected
        )
    for table in ("dropped_cities", "rejected_cities"):
        assert read_in_file_order(tmp_path / table, "city", "verdict") == [
            ("oak", "missing_measure")
        ]


def test_outage_jobs_write_sorted_output_tables(spark, market, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    jobs.clean_outages(spark, market, str(tmp_path))
    jobs.outages_daily(spark, market, str(tmp_path))
    start_times = read_in_file_order(tmp_path / "cleaned_outages", "starttime")
    assert [start_time.day for (start_time,) in start_times] == [1, 2, 2, 3, 3, 3]
    daily_counts = read_in_file_order(
        tmp_path / "daily_outages", "obs_date", "outage_count"
    )
    assert daily_counts == [(january(day), day) for day in (1, 2, 3)]
    enriched_rows = read_in_file_order(
        tmp_path / "enriched_outages", "matched_station_name", "regionid"
    )
    assert enriched_rows == [("Fern", "R1")] * 6


def test_gazetteer_csv_is_parsed_by_header_in_file_order(spark, market, tmp_path):
    csv_path = tmp_path / "list [2].csv"
    lines = ["state,note,name", 'West,"a,\n""b""",Fern', "East,,", ""]
    lines += ["East,, FERN", "East,x,Fern,y"]
    csv_path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert_rows(
        jobs.load_gazetteer(spark, market, str(tmp_path), str(csv_path)),
        [
            (1, "Fern", "West", None, 0, 0),
            (2, None, "East", "R1", 1, 1),
            (3, " FERN", "East", "R1", 1, 5),
            (4, "Fern", "East", "R1", 0, 0),
        ],
    )
    mapping_rows = read_in_file_order(
        tmp_path / "substation_mapping", "substationid", "matched_station_name"
    )
    assert_rows(mapping_rows, [("FERN", " FERN"), ("XYZ", None)])
    assert (
        len(read_in_file_order(tmp_path / "substation_gazetteer.parquet", "voltage_kv"))
        == 4
    )
    csv_path.write_text("state,title\nEast,Fern\n")
    with pytest.raises(ValueError, match="no column headed name"):
        jobs.load_gazetteer(spark, market, str(tmp_path), str(csv_path))


def test_match_review_lists_top_three_candidates_for_low_score_match(spark, tmp_path):
    station_names = ("Qqqq", "abxy", "ABXY", "abcz", "Fern")
    data_dir = write_tables(
        tmp_path,
        market_regions=[("R1", "elm", "East")],
        substation_gazetteer=[
            (station_no, name, "East") for station_no, name in enumerate(station_names)
        ],
        outage_detail=[
            make_outage(1, substation_id, 1, 1)
            for substation_id in ("ABCD", "ABCD", "FERN")
        ],
    )
    top_candidates = [
        (1, 3, "abcz", "R1", 75),
        (2, 1, "abxy", "R1", 50),
        (3, 2, "ABXY", "R1", 50),
    ]
    assert_rows(
        jobs.substation_match_review(spark, data_dir),
        [("ABCD", *row, 2) for row in top_candidates],
    )


def test_status_codes_are_parsed_by_header_with_text_preserved(spark, tmp_path):
    records = ['"Called off, ""for now"" ",OFF', ",NEW", ",NEW", "Short"]
    text = report("DESCRIPTION,OUTAGESTATUSCODE", *records, line_end="\r\n")
    files = {
        "a#network#outagestatuscode.csv": text,
        "old/NETWORK_OUTAGESTATUSCODE.CSV": text,
    }
    codes_df = jobs.outage_status_codes(
        spark, write_tables(tmp_path, landed_lines=make_landed_lines(files))
    )
    assert_rows(
        codes_df,
        [("OFF", 'Called off, "for now" '), *[("NEW", None)] * 2, (None, "Short")],
    )


def test_rainfall_bins_include_lower_bound_and_allow_no_outages(spark, market):
    populated_bins = {1: (1, 1, 1.0), 3: (1, 1, 2.0), 4: (1, 1, 3.0), 6: (1, 0, None)}
    expected = [
        (bin_no, *populated_bins.get(bin_no, (0, 0, None))) for bin_no in range(1, 10)
    ]
    assert_rows(jobs.rainfall_bin_outages(spark, market).drop("rainfall_bin"), expected)


def test_correlates_outages_with_lagged_weather(spark, market):
    rows = jobs.lagged_weather_correlation(spark, market).collect()
    correlations = {row[:2]: row[2:] for row in rows}
    assert len(correlations) == 64
    assert correlations["rainfall_lag1", "outage_count"] == (2, pytest.approx(1))
    assert correlations["total_duration_minutes", "maxtemp_lag1"] == (
        2,
        pytest.approx(-1),
    )
    assert correlations["rainfall_lag1", "maxtemp_lag1"] == (3, pytest.approx(-1))
    assert correlations["rainfall_lag2", "outage_count"] == (1, None)
    assert correlations["maxtemp_lag3", "outage_count"] == (0, None)


def test_volatility_requires_at_least_two_days(spark, market):
    min_stddev = math.sqrt(50)
    no_outage_stddev = math.sqrt(700 / 3)
    quartiles = [
        min_stddev + (10 - min_stddev) * quantile for quantile in (0.25, 0.5, 0.75)
    ]
    expected = [
        (True, 2, *quartiles, min_stddev, 10, 0),
        (False, 1, *[no_outage_stddev] * 5, 0),
    ]
    assert_rows(jobs.volatility_by_outage_day(spark, market), expected)


def test_stored_panel_analysis_returns_expected_metrics(spark, market):
    metrics = {
        row[:3]: row[3] for row in jobs.analyse_stored_panel(spark, market).collect()
    }
    assert metrics["rainfall_bin_outages", "4", "mean_outage_count"] == 3
    assert metrics["rainfall_bin_outages", "6", "mean_outage_count"] is None
    assert metrics["price_by_outage_day", "true", "q3"] == 25
    assert metrics["volatility_by_outage_day", "true", "whisker_high"] == pytest.approx(
        10
    )
    assert metrics[
        "weather_outage_correlation", "maxtemp|outage_count", "r"
    ] == pytest.approx(-1)


def test_interval_volatility_window_spans_days_and_gaps(spark, tmp_path):
    prices = [
        (1, "23:55", 0.0),
        (1, "23:55", 20.0),
        (2, "00:00", 20.0),
        (9, "12:00", 30.0),
    ]
    prices += [(9, "12:05", 30.0), (9, "12:10", math.nan), (9, "12:15", 30.0)]
    records = [
        make_dispatch_record(day, time, rrp=price) for day, time, price in prices
    ]
    result_df = jobs.interval_price_volatility(
        spark, write_tables(tmp_path, dispatch_price=records)
    )
    expected = [
        (10, None),
        (20, math.sqrt(50)),
        (30, 10),
        (30, math.sqrt(100 / 3)),
        (30, 0),
    ]
    assert [row[2:] for row in sorted(result_df.collect())] == list(
        map(pytest.approx, expected)
    )


def test_price_spike_episode_spans_midnight_but_splits_on_gap(spark, tmp_path):
    spike_prices = [
        (1, "23:55", 300.0),
        (2, "00:00", 1.0),
        (2, "00:00", 500.0),
        (2, "00:10", 200.0),
    ]
    baseline_prices = [(day, "12:00", float(day)) for day in range(1, 29)]
    records = [
        make_dispatch_record(day, time, rrp=price)
        for day, time, price in spike_prices + baseline_prices
    ]
    assert_rows(
        jobs.price_spike_episodes(
            spark, write_tables(tmp_path, dispatch_price=records)
        ),
        [
            (
                "R1",
                parse_ts("2020-01-01 23:55"),
                parse_ts("2020-01-02 00:00"),
                2,
                500,
                28,
            ),
            (
                "R1",
                parse_ts("2020-01-02 00:10"),
                parse_ts("2020-01-02 00:10"),
                1,
                200,
                28,
            ),
        ],
    )


def test_exported_control_totals(spark, tmp_path):
    records = ('"1970/01/02 00:00:00",R1,-10', '"1970/01/02 00:05:00",R1,30', ",R22,")
    files = {"TRADINGPRICE/a.csv": report("SETTLEMENTDATE,REGIONID,RRP", *records)}
    totals_df = jobs.export_study_tables(
        spark, write_tables(tmp_path, landed_lines=make_landed_lines(files))
    )
    totals_by_column = {row[:2]: row[2:] for row in totals_df.collect()}
    assert totals_by_column["trading_merged", "rrp"] == (3, 2, 40)
    assert totals_by_column["trading_merged", "regionid"] == (3, 3, 7)
    assert totals_by_column["trading_price_daily", "obs_date"] == (1, 1, 86_400)
    assert totals_by_column["master_panel", "rrp_y"] == (1, 1, 10)
    assert totals_by_column["flagged_panel", "rrp_y"] == (0, 0, 0)
