"""Tests for streaming jobs: late data, duplicate batches, restarts and crash recovery."""

from __future__ import annotations

import math
import os
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from gridpanel.operators.similarity_join import NameIndex
from gridpanel.schemas import get_schema_ddl
from gridpanel.storage.files import Journal, Location
from gridpanel.streaming import (
    archives,
    daily_outages,
    daily_prices,
    heatwaves,
    price_demand,
    upserts,
)
from gridpanel.streaming.inbox import read_inbox, read_zip_inbox
from tests.support import assert_rows, parse_ts, make_df, make_zip


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture
def land(spark, folder):
    """Provide a helper that appends rows to a table's inbox and returns the inbox as a stream."""

    def append_rows(table, *rows):
        make_df(spark, get_schema_ddl(table), rows).coalesce(1).write.parquet(
            (folder / table).path, "append"
        )
        return read_inbox(folder / table, get_schema_ddl(table))

    return append_rows


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Crash a stream after its first sink commit, before Spark checkpoints it, then restart it."""

    def crash_and_restart(start_query):
        original_save = Journal.save
        save_counter = count()

        def save_and_fail_once(journal, state):
            original_save(journal, state)
            if next(save_counter) == 0:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Journal, "save", save_and_fail_once)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def test_replay_spans_multiple_batches_and_is_idempotent(spark, data_dir, folder):
    initial_rows = daily_prices.stream_daily_prices(
        spark, data_dir, folder.path
    ).collect()
    versions = (folder / "daily_prices/_versions").names()
    assert_rows(
        daily_prices.stream_daily_prices(spark, data_dir, folder.path), initial_rows
    )
    assert (folder / "daily_prices/_versions").names() == versions and len(versions) > 1


def test_late_price_updates_daily_aggregate_exactly_once(folder, land, run_with_a_stop):
    def make_price(time, rrp):
        return {"settlementdate": time and parse_ts(time), "regionid": "R1", "rrp": rrp}

    initial_stream = land(
        "dispatch_price",
        make_price("2018-01-01 10:00", 10.0),
        make_price("2024-01-01", math.nan),
    )
    daily_prices.start_price_stream(initial_stream, folder).awaitTermination()
    late_stream = land(
        "dispatch_price", make_price("2018-01-01 11:00", -20.0), make_price(None, 1.0)
    )
    run_with_a_stop(lambda: daily_prices.start_price_stream(late_stream, folder))
    assert_rows(
        daily_prices.read_daily_prices(folder),
        [
            (date(2018, 1, 1), "R1", 2, -5, -20, 10),
            (date(2024, 1, 1), "R1", 1, None, None, None),
        ],
    )


def test_new_substations_are_matched_incrementally(
    spark, folder, land, run_with_a_stop
):
    def make_outage(substation_id, end_time="2020/01/01 11:00:00"):
        return {
            "substationid": substation_id,
            "starttime": "2020/01/01 10:00:00",
            "endtime": end_time,
        }

    schema = (
        "station_no bigint, station_name string, state_name string, regionid string"
    )
    stations_df = make_df(
        spark, schema, [(1, "Alder", "East", "R1"), (2, "Fern Hill", "West", "R2")]
    )
    station_index = NameIndex(stations_df, "station_name", "station_no")
    daily_outages.start_outage_stream(
        land("outage_detail", make_outage("ALDR")), station_index, folder
    ).awaitTermination()
    next_stream = land(
        "outage_detail",
        make_outage("ALDR"),
        make_outage("FERN_HL"),
        make_outage("ALDER_2", None),
    )
    run_with_a_stop(
        lambda: daily_outages.start_outage_stream(next_stream, station_index, folder)
    )
    mapping_df = (
        daily_outages.get_mapping_table(folder)
        .read()
        .select("substationid", "regionid")
    )
    assert_rows(mapping_df, [("ALDR", "R1"), ("FERN_HL", "R2"), ("ALDER_2", "R1")])
    daily_df = daily_outages.get_daily_outages_table(folder).read()
    assert_rows(
        daily_df, [(date(2020, 1, 1), "R1", 2, 120), (date(2020, 1, 1), "R2", 1, 60)]
    )


def test_alert_is_emitted_once_by_batch_that_completes_heatwave(
    folder, land, run_with_a_stop
):
    def land_readings(*readings):
        return land(
            "weather_readings",
            *(("Elm_maxTemp.csv", 1, 1, 2020, 1, *reading) for reading in readings),
        )

    initial_stream = land_readings(
        (1, 36.0), (3, 36.0), (4, 36.0), (2, math.nan), (5, 35.0), (32, 40.0)
    )
    heatwaves.start_heatwave_stream(initial_stream, folder).awaitTermination()
    assert heatwaves.get_alerts_table(folder).read().isEmpty()
    late_stream = land_readings((2, 40.0))
    run_with_a_stop(lambda: heatwaves.start_heatwave_stream(late_stream, folder))
    heatwaves.start_heatwave_stream(
        land_readings((2, 41.0), (3, 36.0), (6, 36.0)), folder
    ).awaitTermination()
    assert_rows(
        heatwaves.get_alerts_table(folder).read(),
        [("elm", date(2020, 1, 3)), ("elm", date(2020, 1, 4))],
    )


def test_price_and_demand_streams_join_in_either_arrival_order(
    folder, land, run_with_a_stop
):
    settlement_ts = parse_ts("2020-01-01 10:00")

    def make_record(run_no, published_at, **values):
        join_keys = {
            "settlementdate": settlement_ts,
            "regionid": "R1",
            "runno": run_no,
            "intervention": 0,
        }
        return (
            join_keys
            | {"lastchanged": published_at and parse_ts(f"2020-01-01 {published_at}")}
            | values
        )

    price_stream = land(
        "dispatch_price",
        make_record(1, "10:00", rrp=1.0),
        make_record(2, "10:00", rrp=2.0),
        make_record(4, None, rrp=4.0),
    )
    demand_stream = land(
        "region_summary",
        make_record(3, "10:59", totaldemand=30.0),
        make_record(4, "10:00"),
    )
    price_demand.start_price_demand_stream(
        price_stream, demand_stream, folder
    ).awaitTermination()
    land("dispatch_price", make_record(3, "09:59", rrp=math.nan))
    land(
        "region_summary",
        make_record(1, "11:00", totaldemand=10.0),
        make_record(2, "11:00:01", totaldemand=20.0),
    )
    run_with_a_stop(
        lambda: price_demand.start_price_demand_stream(
            price_stream, demand_stream, folder
        )
    )
    land("dispatch_price", make_record(1, "10:30", rrp=1.0), make_record(3, "10:00"))
    price_demand.start_price_demand_stream(
        price_stream, demand_stream, folder
    ).awaitTermination()
    assert_rows(
        price_demand.get_pairs_table(folder).read(),
        [
            (settlement_ts, "R1", 1, 0, 1.0, 10.0, None),
            (settlement_ts, "R1", 3, 0, None, 30.0, None),
        ],
    )


def test_redelivered_archive_is_deduplicated(folder, land, run_with_a_stop):
    first_archive = (
        "one.zip",
        None,
        make_zip({"a/x.csv": "C\nD,1\r\nD,1\n", "empty.CSV": ""}),
    )
    archives.start_archive_stream(
        land("report_archives", first_archive), folder
    ).awaitTermination()
    second_archive = ("two.zip", None, make_zip({"a/x.csv": "D,2"}))
    next_stream = land(
        "report_archives",
        first_archive,
        second_archive,
        ("cut.zip", None, second_archive[2][:20]),
        ("two.part", None, b""),
    )
    run_with_a_stop(lambda: archives.start_archive_stream(next_stream, folder))
    assert_rows(
        archives.read_archive_statuses(folder),
        [
            ("one.zip", "loaded", 2, 2),
            ("two.zip", "loaded", 1, 1),
            ("cut.zip", "corrupt", 0, 0),
        ],
    )
    assert_rows(
        archives.read_archive_records(folder),
        [
            ("one.zip", "a/x.csv", 2, "D,1\r"),
            ("one.zip", "a/x.csv", 3, "D,1"),
            ("two.zip", "a/x.csv", 1, "D,2"),
        ],
    )


def test_zip_files_are_ingested_regardless_of_modification_time(folder, tmp_path):
    (tmp_path / "downloads").mkdir()
    for file_name, mtime in (("new #1.zip", 1_700_000_000), ("old.zip", 1_500_000_000)):
        (tmp_path / "downloads" / file_name).write_bytes(make_zip({"x.csv": "D,1"}))
        os.utime(tmp_path / "downloads" / file_name, (mtime, mtime))
        archives.start_archive_stream(
            read_zip_inbox(folder / "downloads"), folder
        ).awaitTermination()
    expected = [("new #1.zip", "loaded", 1, 1), ("old.zip", "loaded", 1, 1)]
    assert_rows(archives.read_archive_statuses(folder), expected)


def test_zip_stream_recovers_from_crash_and_ingests_new_files(
    folder, tmp_path, run_with_a_stop
):
    def simulate_download(file_name):
        (tmp_path / "part").write_bytes(make_zip({"x.csv": "D,1"}))
        (tmp_path / "part").rename(tmp_path / "downloads" / file_name)

    (tmp_path / "downloads").mkdir()
    zip_stream = read_zip_inbox(folder / "downloads")
    simulate_download("_first.zip")
    run_with_a_stop(lambda: archives.start_archive_stream(zip_stream, folder))
    query = archives.start_archive_stream(
        zip_stream, folder, trigger={"processingTime": "1 second"}
    )
    try:
        simulate_download(".second.zip")
        polled_counts = (
            archives.read_archive_statuses(folder).count() for _ in range(100)
        )
        assert 2 in polled_counts
    finally:
        query.stop()
    expected = [("_first.zip", "loaded", 1, 1), (".second.zip", "loaded", 1, 1)]
    assert_rows(archives.read_archive_statuses(folder), expected)


def test_outage_upsert_ignores_stale_versions(spark, folder):
    def upsert_batch(batch_name, *versions):
        columns = ("substationid", "lastchanged", "outagestatuscode")
        rows = [{"outageid": 1, **dict(zip(columns, version))} for version in versions]
        table = upserts.get_outage_versions_table(folder)
        upserts.merge_outage_records(
            table, batch_name, make_df(spark, get_schema_ddl("outage_detail"), rows)
        )
        return table.read().select(*columns)

    upsert_batch("first", (None, "2020/01/02 00:00:00", "NEW"), ("", "soon", "A"))
    latest_df = upsert_batch(
        "second",
        (None, "2020/01/01 00:00:00", "OLD"),
        ("", None, "B"),
        ("", None, None),
    )
    assert_rows(latest_df, [(None, parse_ts("2020-01-02"), "NEW"), ("", None, "B")])


def test_demand_merge_is_idempotent(spark, folder):
    for batch_name, values in (
        ("first", [10.0, math.nan]),
        ("late", [40.0]),
        ("late", [40.0]),
    ):
        rows = [
            {
                "settlementdate": parse_ts("2020-01-01"),
                "regionid": "R1",
                "totaldemand": x,
            }
            for x in values
        ]
        table = upserts.get_demand_totals_table(folder)
        upserts.merge_demand_records(
            table, batch_name, make_df(spark, get_schema_ddl("region_summary"), rows)
        )
    assert_rows(
        upserts.read_daily_demand(table), [(date(2020, 1, 1), "R1", 3, 25.0, None)]
    )
