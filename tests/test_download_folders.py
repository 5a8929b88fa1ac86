"""Tests for reading ZIP archives in place, using synthetic valid and corrupt archives."""

from __future__ import annotations

import io
import zipfile
from datetime import date
from hashlib import sha256
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from gridpanel import jobs
from gridpanel.schemas import get_schema_ddl
from gridpanel.sources import archives
from gridpanel.storage.files import Journal, Location
from gridpanel.streaming.archives import read_archive_statuses, start_archive_stream
from gridpanel.streaming.inbox import read_zip_inbox
from tests.support import assert_rows, parse_ts, make_df, report, write_files, make_zip

ARCHIVE_NAMES = ("a.zip", "_b.zip", ".c.zip", "d +%20#[é].zip", "_old/2020/a.zip")


def make_price_report(*values: float, envelope: str = "DISPATCH,PRICE") -> str:
    records = (f'"2020/01/01 12:00:00",R1,{value}' for value in values)
    return report("SETTLEMENTDATE,REGIONID,RRP", *records).replace(
        "GROUP,TABLE", envelope
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def snapshot_reports(folder: Path) -> dict[Path, tuple[str, int]]:
    return {
        path: (path.read_text(), path.stat().st_mtime_ns)
        for path in folder.glob("*/*.csv")
    }


@pytest.fixture
def downloads(tmp_path) -> str:
    files = {
        name: make_zip({f"{n}.csv": make_price_report(n)})
        for n, name in enumerate(ARCHIVE_NAMES)
    }
    return write_files(
        tmp_path / "down [loads]", files | {"empty.zip": b"", "e.zip.part": b"x"}
    )


def test_extracts_all_zip_files_regardless_of_name(spark, downloads, tmp_path):
    files_df = jobs.extract_archives(spark, downloads, str(tmp_path / "out"))
    expected = [
        (f"{n}.csv", name, digest(make_price_report(n)))
        for n, name in enumerate(ARCHIVE_NAMES)
    ]
    assert_rows(files_df.select("file_name", "archive_name", "sha256"), expected)
    corrupt_df = spark.read.parquet(str(tmp_path / "out/corrupt_archives"))
    assert_rows(corrupt_df.select("archive_name"), [("empty.zip",)])


def test_reads_prices_from_hidden_and_visible_archives(spark, tmp_path):
    prefixes = {1: "", 2: "_", 3: ".", 4: "_old/."}
    files = {
        f"{prefix}PUBLIC_DVD_DISPATCHPRICE_20200{month}010000_1.zip": make_zip(
            {"a.csv": make_price_report(month)}
        )
        for month, prefix in prefixes.items()
    }
    folder = write_files(tmp_path, files)
    daily_df = jobs.read_zipped_reports(spark, folder)
    assert_rows(daily_df, [("DISPATCHPRICE", date(2020, 1, 1), "R1", 4, 2.5)])
    assert jobs.missing_archive_months(spark, folder).count() == 474 - 4


def test_loads_all_zip_files_into_archive_table(spark, downloads):
    archives_df = archives.with_zip_bytes(archives.read_archives(spark, downloads))
    expected = [
        (name, Path(downloads, name).read_bytes())
        for name in (*ARCHIVE_NAMES, "empty.zip")
    ]
    assert_rows(archives_df.drop("landed_at"), expected)


def test_stream_ingests_all_zip_files_and_lands_only_metadata(
    spark, downloads, tmp_path
):
    expected = [
        *((name, "loaded", 1, 1) for name in ARCHIVE_NAMES),
        ("empty.zip", "corrupt", 0, 0),
    ]
    assert_rows(
        jobs.stream_ingest_archives(spark, downloads, str(tmp_path / "out")), expected
    )
    inbox_df = spark.read.parquet(str(tmp_path / "out/inbox"), recursiveFileLookup=True)
    assert inbox_df.columns == ["archive_name", "landed_at"]

    store = Location(spark, tmp_path / "watched")
    source = Location(spark, downloads)
    for new_files in (
        {},
        {
            "_b.zip": b"not opened again",
            ".f.zip": make_zip({"f.csv": make_price_report(1, 2)}),
        },
    ):
        write_files(Path(downloads), new_files)
        start_archive_stream(read_zip_inbox(source), store).awaitTermination()
    assert_rows(read_archive_statuses(store), [*expected, (".f.zip", "loaded", 1, 2)])


def test_archive_missing_on_restart_is_ingested_once_restored(
    spark, tmp_path, monkeypatch
):
    present_dir = write_files(
        tmp_path / "present", {"_a.zip": make_zip({"a.csv": make_price_report(1)})}
    )
    absent_dir = write_files(tmp_path / "absent", {"b.zip": b""})
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Journal, "save", Mock(side_effect=RuntimeError("stopped")))
        jobs.stream_ingest_archives(spark, present_dir, output_dir)
    corrupt_status = ("b.zip", "corrupt", 0, 0)
    assert_rows(
        jobs.stream_ingest_archives(spark, absent_dir, output_dir), [corrupt_status]
    )
    statuses_df = jobs.stream_ingest_archives(spark, present_dir, output_dir)
    assert_rows(statuses_df, [corrupt_status, ("_a.zip", "loaded", 1, 1)])


def test_filter_archives_by_name_skips_unrelated_parquet_files(spark, tmp_path):
    table_path = tmp_path / "report_archives.parquet"

    def append_archive(name: str) -> None:
        df = make_df(
            spark,
            get_schema_ddl("report_archives"),
            [(name, parse_ts("2020-01-01"), b"content")],
        )
        df.coalesce(1).write.parquet(str(table_path), "append")

    append_archive("old.zip")
    (old_file,) = table_path.glob("part-*")
    append_archive("new.zip")
    names_df = make_df(
        spark, "archive_name string", [("new.zip",), ("new.zip",), ("gone.zip",)]
    )
    filtered_df = archives.filter_archives_by_name(
        archives.read_archives(spark, str(tmp_path)), names_df
    )
    old_file.write_bytes(b"no longer readable")
    assert_rows(filtered_df.drop("landed_at"), [("new.zip", b"content")])


def test_large_archive_is_split_across_tasks_and_fully_rejected_if_corrupt(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "SPLIT_BYTES", 500)
    content = make_zip(
        {f"{n}.csv": make_price_report(n) for n in range(41)} | {"note.txt": "intact"}
    )
    valid_name, corrupt_name = (f"PUBLIC_DVD_DISPATCHPRICE_{n}.zip" for n in (1, 2))
    files = {
        f"2020/{valid_name}": content,
        corrupt_name: content.replace(b"intact", b"broken"),
    }
    folder = write_files(tmp_path, files)
    members_df = archives.list_members(archives.read_archives(spark, folder)).dropna(
        subset="sha256"
    )
    partition_ids_df = members_df.filter(F.col("archive_name") != corrupt_name).select(
        F.spark_partition_id()
    )
    assert (
        len(set(partition_ids_df.collect())) > 1
        or spark.sparkContext.defaultParallelism == 1
    )

    extracted_df = jobs.extract_archives(spark, folder).select(
        "file_name", "archive_name"
    )
    assert_rows(extracted_df, [(f"{n}.csv", f"2020/{valid_name}") for n in range(41)])
    daily_df = jobs.read_zipped_reports(spark, folder)
    assert_rows(daily_df, [("DISPATCHPRICE", date(2020, 1, 1), "R1", 41, 20.0)])
    expected_statuses = [
        (f"2020/{valid_name}", "loaded", 41, 41),
        (corrupt_name, "corrupt", 0, 0),
    ]
    assert_rows(jobs.stream_ingest_archives(spark, folder), expected_statuses)


def test_storage_error_is_not_treated_as_corrupt_archive(tmp_path, monkeypatch):
    (tmp_path / "a.zip").write_bytes(make_zip({"a.csv": "a"}))
    failing_file = Mock(
        size=lambda: 100, read_at=Mock(side_effect=OSError("timed out"))
    )
    monkeypatch.setattr(
        archives,
        "_InPlace",
        lambda _, reader_cls=archives._InPlace: reader_cls(failing_file),
    )
    split = {"zip_uri": (tmp_path / "a.zip").as_uri()}
    with pytest.raises(archives.StorageReadError, match="timed out"):
        list(archives._read_archive(split, "a.zip", list))


@pytest.mark.parametrize("piece_bytes", [1, 2, 5, 1000])
def test_member_metadata_is_independent_of_chunk_size(piece_bytes):
    content = b"D,first\nI,head\r\nDD,\nD,\nD,\n D,\nD"
    (metadata,) = archives._read_member_metadata(io.BytesIO(content), piece_bytes)
    assert (metadata["header"], metadata["record_count"]) == ("I,head\r", 3)


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_sort_downloads_routes_reports_by_dataset_for_daily_jobs(spark, tmp_path):
    zip_with_duplicates = io.BytesIO()
    with zipfile.ZipFile(zip_with_duplicates, "w") as archive:
        archive.writestr("x.csv", make_price_report(999))
        archive.writestr("x.csv", make_price_report(10))
    trading = make_price_report(7, envelope='"TRADING",PRICE')
    bids = make_price_report(1, 2, envelope="BIDS,")
    members = {
        "../up/x.csv": make_price_report(10),
        "_.Csv": make_price_report(40),
        "t.CSV": trading,
        "o.csv": bids,
    }
    files = {
        ".1.zip": zip_with_duplicates.getvalue(),
        "_2.zip": make_zip(members | {"page.csv": "<html>", "note.txt": "no report"}),
        "3.zip": make_zip(members | {"note.txt": "intact"}).replace(
            b"intact", b"broken"
        ),
    }
    folder = write_files(tmp_path / "downloads", files)
    output_dir = tmp_path / "sorted"
    expected = [
        (".1.zip", "x.csv", "filed", "DISPATCHPRICE", 1, digest(make_price_report(10))),
        (
            "_2.zip",
            "../up/x.csv",
            "filed",
            "DISPATCHPRICE",
            1,
            digest(make_price_report(10)),
        ),
        ("_2.zip", "_.Csv", "filed", "DISPATCHPRICE", 1, digest(make_price_report(40))),
        ("_2.zip", "t.CSV", "filed", "TRADINGPRICE", 1, digest(trading)),
        ("_2.zip", "o.csv", "unknown", "BIDS", 2, digest(bids)),
        ("_2.zip", "page.csv", "unknown", None, 0, digest("<html>")),
        ("3.zip", "", "corrupt", None, None, None),
    ]
    assert_rows(jobs.sort_downloads(spark, folder, str(output_dir)), expected)
    snapshot = snapshot_reports(output_dir)
    assert sorted(digest(text) for text, _ in snapshot.values()) == sorted(
        r[-1] for r in expected[:4]
    )
    assert_rows(
        jobs.dispatch_price_daily(spark, str(output_dir)).select("rrp"), [(20.0,)]
    )
    assert_rows(
        jobs.trading_price_daily(spark, str(output_dir)).select("rrp"), [(7.0,)]
    )
    assert jobs.region_summary_daily(spark, str(output_dir)).isEmpty()

    assert_rows(jobs.sort_downloads(spark, folder, str(output_dir)), expected)
    assert snapshot_reports(output_dir) == snapshot
    jobs.sort_downloads(
        spark, write_files(Path(folder), {".1.zip": b""}), str(output_dir)
    )
    assert spark.read.parquet(str(output_dir / "unaccounted_reports")).count() == 1
