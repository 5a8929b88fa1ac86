"""Tests for incrementally syncing daily tables from a report folder. Inline reports are synthetic."""

from __future__ import annotations

import os
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from gridpanel import jobs
from gridpanel.schemas import MARKET_DATASETS
from gridpanel.sources import hidden_files
from gridpanel.storage.files import Journal, Location
from gridpanel.streaming.report_folder import get_daily_table
from tests.support import assert_matches_sql, assert_rows, report, write_files
from tests.test_study import unpack_raw_files


def make_price_report(year: int, *prices: object) -> str:
    records = (f'"{year}/01/01 12:00:00",R1,{price}' for price in prices)
    return report("SETTLEMENTDATE,REGIONID,RRP", *records)


def day(year: int, record_count: int, mean_price: float | None) -> tuple:
    return "TRADINGPRICE", date(year, 1, 1), "R1", record_count, mean_price


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_sync_matches_daily_jobs_on_sample_data(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(hidden_files, "SPLIT_BYTES", 5000)
    store = Location(spark, tmp_path / "store")
    jobs.sync_market_reports(
        spark, unpack_raw_files(data_dir, tmp_path / "reports"), store.path
    )
    for dataset in MARKET_DATASETS:
        daily_df = get_daily_table(store, dataset).read().drop("record_count")
        assert_matches_sql(daily_df, data_dir, f"{dataset.table}_daily")


def test_sync_reads_only_new_and_modified_files(spark, tmp_path):
    reports_dir = tmp_path / "reports/TRADINGPRICE"
    store_dir = tmp_path / "store"

    def sync(files):
        write_files(reports_dir, files)
        daily_rows = jobs.sync_market_reports(
            spark, str(reports_dir.parent), str(store_dir)
        ).collect()
        return daily_rows, dict(
            spark.read.parquet(str(store_dir / "trading_price/skipped_files")).collect()
        )

    initial_files = {
        "stays.csv": make_price_report(2019, 10),
        "_leaves.CSV": make_price_report(2020, 5),
        "empty.csv": "",
    }
    initial_files |= {
        "mended.csv": make_price_report(2019, 40, "too,long"),
        "breaks.csv": make_price_report(2021, ""),
    }
    daily_rows, skipped = sync(
        initial_files
        | {
            "notes.txt": make_price_report(2019, 1),
            "old/deep.csv": make_price_report(2019, 1),
        }
    )
    assert_rows(daily_rows, [day(2019, 1, 10), day(2020, 1, 5), day(2021, 1, None)])
    assert skipped == {
        "TRADINGPRICE/empty.csv": "no_header",
        "TRADINGPRICE/mended.csv": "long_record",
    }

    # Change the price but preserve size and mtime: the new price appears only if the file is reread.
    original_stat = (reports_dir / "stays.csv").stat()
    (reports_dir / "stays.csv").write_text(make_price_report(2019, 99))
    os.utime(
        reports_dir / "stays.csv",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    (reports_dir / "_leaves.CSV").unlink()
    daily_rows, skipped = sync(
        {
            "mended.csv": make_price_report(2019, 40),
            ".copy.csv": make_price_report(2019, 40),
            "breaks.csv": make_price_report(0, 1),
        }
    )
    assert_rows(daily_rows, [day(2019, 3, 30)])
    assert skipped == {
        "TRADINGPRICE/empty.csv": "no_header",
        "TRADINGPRICE/breaks.csv": "bad_time",
    }

    mtimes_before = snapshot_mtimes(store_dir)
    assert (
        sync({}) == (daily_rows, skipped)
        and snapshot_mtimes(store_dir) == mtimes_before
    )


@pytest.mark.parametrize("commits", [0, 1])
def test_interrupted_sync_recovers_on_next_run(spark, tmp_path, monkeypatch, commits):
    def sync(files):
        write_files(tmp_path / "TRADINGPRICE", files)
        return jobs.sync_market_reports(spark, str(tmp_path), str(tmp_path / "store"))

    def save_or_fail(journal, state):
        if next(save_counter) == commits:
            raise RuntimeError("stopped")
        original_save(journal, state)

    sync({"a.csv": make_price_report(2019, 1)})
    original_save = Journal.save
    save_counter = count()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Journal, "save", save_or_fail)
        sync({"a.csv": make_price_report(2020, 2, 4)})
    assert_rows(
        sync({"b.csv": make_price_report(2021, 5)}), [day(2020, 2, 3), day(2021, 1, 5)]
    )


def test_sync_raises_on_missing_source_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.sync_market_reports(
            spark, str(tmp_path / "mistyped"), str(tmp_path / "store")
        )
