"""Tests for rerunning incremental jobs into the same output folder after new source rows arrive."""

from __future__ import annotations

from datetime import date

import pytest

from gridpanel import jobs
from gridpanel.schemas import get_schema_ddl
from gridpanel.storage import scratch
from gridpanel.storage.files import Location
from gridpanel.streaming import inbox
from gridpanel.streaming.daily_prices import read_daily_prices, start_price_stream
from gridpanel.streaming.heatwaves import start_heatwave_stream, get_alerts_table
from tests.support import assert_rows, parse_ts, make_df, write_tables, make_zip

OLD, NEW = date(2020, 1, 1), date(2024, 1, 1)
START = "2020/01/01 10:00:00"


def make_market_record(day: date, value: float) -> dict:
    timestamp = parse_ts(str(day))
    key_fields = {
        "settlementdate": timestamp,
        "regionid": "R1",
        "runno": 1,
        "intervention": 0,
    }
    return key_fields | {"lastchanged": timestamp, "rrp": value, "totaldemand": value}


def make_outage(outage_id: int, changed: str) -> dict:
    timestamps = {
        "starttime": START,
        "endtime": "2020/01/01 11:00:00",
        "lastchanged": changed,
    }
    return {"outageid": outage_id, "substationid": "FERN"} | timestamps


def make_hot_reading(month: int, day: int) -> tuple:
    return "elm_maxTemp.csv", day, 1, 2020, month, day, 40.0


def make_archive(name: str, year: int) -> tuple:
    return name, parse_ts(f"{year}-01-01"), make_zip({"x.csv": "D,1"})


# Each case maps a job name to (initial source rows, new source rows, expected result).
INCREMENTAL_MARKET_ROWS = [
    make_market_record(OLD, 10.0),
    make_market_record(OLD, 40.0),
    make_market_record(NEW, 7.0),
]
INCREMENTAL_CASES = {
    "stream_daily_prices": (
        {"dispatch_price": [make_market_record(OLD, 10.0)]},
        {"dispatch_price": INCREMENTAL_MARKET_ROWS},
        [(OLD, "R1", 3, 20, 10, 40), (NEW, "R1", 1, 7, 7, 7)],
    ),
    "upsert_daily_demand": (
        {"region_summary": [make_market_record(OLD, 10.0)]},
        {"region_summary": INCREMENTAL_MARKET_ROWS},
        [(OLD, "R1", 3, 20, None), (NEW, "R1", 1, 7, None)],
    ),
    "stream_price_demand_join": (
        {
            "dispatch_price": [make_market_record(OLD, 1.0)],
            "region_summary": [make_market_record(NEW, 2.0)],
        },
        {
            "dispatch_price": [make_market_record(NEW, 3.0)],
            "region_summary": [make_market_record(OLD, 4.0)],
        },
        [
            (parse_ts(str(OLD)), "R1", 1, 0, 1, 4, None),
            (parse_ts(str(NEW)), "R1", 1, 0, 3, 2, None),
        ],
    ),
    "stream_daily_outages": (
        {
            "outage_detail": [make_outage(1, START)],
            "substation_gazetteer": [(1, "Fern", "East")],
            "market_regions": [("R1", "elm", "East")],
        },
        {"outage_detail": [make_outage(1, START), make_outage(2, "soon")]},
        [(OLD, "R1", 3, 180)],
    ),
    "upsert_outage_versions": (
        {"outage_detail": [make_outage(1, START)]},
        {
            "outage_detail": [
                make_outage(1, "2020/02/01 00:00:00"),
                make_outage(2, "soon"),
            ]
        },
        [
            (outage_id, "FERN", None, None, START, "2020/01/01 11:00:00", None, changed)
            for outage_id, changed in ((1, parse_ts("2020-02-01")), (2, None))
        ],
    ),
    "stream_heatwave_alerts": (
        {
            "weather_readings": [
                make_hot_reading(1, 30),
                make_hot_reading(2, 1),
                make_hot_reading(2, 2),
            ]
        },
        {"weather_readings": [make_hot_reading(1, 31)]},
        [("elm", date(2020, 2, 1)), ("elm", date(2020, 2, 2))],
    ),
    "stream_ingest_archives": (
        {"report_archives": [make_archive("a.zip", 2020), make_archive("b.zip", 2022)]},
        {"report_archives": [make_archive("late.zip", 2019)]},
        [(name, "loaded", 1, 1) for name in ("a.zip", "b.zip", "late.zip")],
    ),
}


@pytest.mark.parametrize("name", INCREMENTAL_CASES)
def test_rerun_ingests_new_rows_and_is_idempotent(spark, tmp_path, name):
    job, output_dir, (initial_tables, new_rows, expected) = (
        getattr(jobs, name),
        tmp_path / "out",
        INCREMENTAL_CASES[name],
    )
    job(spark, write_tables(tmp_path / "data", **initial_tables), str(output_dir))
    updated_tables = {
        table: [*new_rows.get(table, []), *rows]
        for table, rows in initial_tables.items()
    }
    data_dir = write_tables(tmp_path / "data", **updated_tables)
    assert_rows(job(spark, data_dir, str(output_dir)), expected)
    commits = sorted(output_dir.rglob("*.json"))
    assert_rows(job(spark, data_dir, str(output_dir)), expected)
    assert sorted(output_dir.rglob("*.json")) == commits


def test_rerun_reads_only_new_files_and_rejects_source_deletes(
    spark, tmp_path, monkeypatch
):
    def write_and_upsert(value, mode):
        df = make_df(
            spark, get_schema_ddl("region_summary"), [make_market_record(OLD, value)]
        )
        df.coalesce(1).write.parquet(
            str(tmp_path / "da ta/region_summary.parquet"), mode
        )
        return jobs.upsert_daily_demand(
            spark, str(tmp_path / "da ta"), str(tmp_path / "out")
        )

    write_and_upsert(10.0, "append")
    with monkeypatch.context() as patch:
        patch.delattr(inbox, "_surplus")
        assert_rows(write_and_upsert(20.0, "append"), [(OLD, "R1", 2, 15, None)])
    with pytest.raises(ValueError, match="have left their table"):
        write_and_upsert(20.0, "overwrite")


def test_storage_stays_bounded_across_micro_batches(spark, tmp_path, monkeypatch):
    def stream_one_row_per_batch(table, rows):
        for i, row in enumerate(rows):
            write_tables(tmp_path / table / str(i), **{table: [row]})
        reader = spark.readStream.schema(get_schema_ddl(table)).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(f"{tmp_path}/{table}/*/{table}.parquet")

    price_store = Location(spark, tmp_path / "prices")
    heatwave_store = Location(spark, tmp_path / "heat")
    # Isolate scratch files: other applications may write to the session's shared folder concurrently.
    monkeypatch.setattr(
        scratch, "shared_folder", lambda session: Location(session, tmp_path / "shared")
    )
    prices_df = stream_one_row_per_batch(
        "dispatch_price", [make_market_record(OLD, 1.0)] * 6
    )
    start_price_stream(prices_df, price_store).awaitTermination()
    readings_df = stream_one_row_per_batch(
        "weather_readings", [make_hot_reading(1, day) for day in (3, 1, 2)]
    )
    start_heatwave_stream(readings_df, heatwave_store).awaitTermination()
    assert_rows(read_daily_prices(price_store), [(OLD, "R1", 6, 1, 1, 1)])
    assert_rows(get_alerts_table(heatwave_store).read(), [("elm", date(2020, 1, 3))])
    assert list((tmp_path / "shared").iterdir()) == []
    assert len(list(tmp_path.glob("prices/daily_prices/rows-*"))) == 2
    commits = list(tmp_path.glob("prices/daily_prices/_versions/*.json"))
    assert len(commits) == 2 and len({commit.stat().st_size for commit in commits}) == 1
