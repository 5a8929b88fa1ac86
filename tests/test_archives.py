"""Tests for ZIP ingestion. All archives built here, including corrupt ones, are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import date
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from gridpanel import jobs
from gridpanel.plans.ingest import archives as archive_jobs
from gridpanel.sources import archives
from tests import brute_force
from tests.support import assert_rows, parse_ts, report, write_tables, make_zip

PRICE_REPORT = report(
    "SETTLEMENTDATE,REGIONID,RRP",
    *(f'"2020/01/01 12:00:00",R1,{n}' for n in range(100)),
)


def read_sample_archives(data_dir):
    rows = pq.read_table(f"{data_dir}/report_archives.parquet").to_pylist()
    return {
        row["archive_name"]: brute_force.read_csv_members(row["zip_bytes"])
        for row in rows
    }


def write_archives(directory: Path, contents: dict[str, bytes]) -> str:
    return write_tables(
        directory,
        report_archives=[
            (name, parse_ts("2020-01-01"), data) for name, data in contents.items()
        ],
    )


def read_folder_files(directory: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.iterdir()}


def test_extraction_keeps_last_sorted_member_per_file_name(spark, data_dir, tmp_path):
    members = sorted(
        (name, *member)
        for name, archive_members in read_sample_archives(data_dir).items()
        for member in archive_members or []
    )
    expected_members = {
        Path(path).name: (name, path, data) for name, path, data in members
    }
    assert_rows(
        jobs.extract_archives(spark, data_dir, str(tmp_path)),
        [
            (file_name, name, path, len(data), hashlib.sha256(data).hexdigest())
            for file_name, (name, path, data) in expected_members.items()
        ],
    )
    assert read_folder_files(tmp_path / "reports") == {
        file_name: data for file_name, (*_, data) in expected_members.items()
    }


def test_extraction_resumes_and_skips_processed_archives(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out put"
    first_batch = {
        "b.zip": make_zip({"deep/x.csv": "from b", "y.CSV": "kept", "z.txt": "no"}),
        "bad.zip": b"",
    }
    data_dir = write_archives(tmp_path / "first", first_batch)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive_jobs, "unpack_members", lambda *_: 1 / 0)
        jobs.extract_archives(spark, data_dir, str(output_dir))
    assert jobs.extract_archives(spark, data_dir, str(output_dir)).count() == 2
    original_mtime = (output_dir / "reports/y.CSV").stat().st_mtime_ns

    second_batch = {
        "a.zip": make_zip({"y.CSV": "loses"}),
        "b.zip": b"not opened again",
        "c.zip": make_zip({"x.csv": "from c"}),
    }
    files_df = jobs.extract_archives(
        spark, write_archives(tmp_path / "later", second_batch), str(output_dir)
    )
    assert_rows(
        files_df.select("file_name", "archive_name"),
        [("x.csv", "c.zip"), ("y.CSV", "b.zip")],
    )
    assert read_folder_files(output_dir / "reports") == {
        "x.csv": b"from c",
        "y.CSV": b"kept",
    }
    assert (output_dir / "reports/y.CSV").stat().st_mtime_ns == original_mtime
    assert_rows(
        spark.read.parquet(str(output_dir / "corrupt_archives")).select("archive_name"),
        [("bad.zip",)],
    )


def test_restart_preserves_written_files_and_leaves_no_staging_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_jobs, "FILES_PER_COMMIT", 1)
    downloads_dir = tmp_path / "downloads"
    reports_dir = tmp_path / "out/reports"
    downloads_dir.mkdir()
    (downloads_dir / "a.zip").write_bytes(
        make_zip({"a.csv": "a", "shared.csv": "loses"})
    )
    (downloads_dir / "b.zip").write_bytes(
        make_zip({"b.csv": "b", "shared.csv": "wins"})
    )

    def fail_before_commit(*args):
        archives.unpack_members(*args).collect()
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(archive_jobs, "unpack_members", fail_before_commit)
        jobs.extract_archives(spark, str(downloads_dir), str(reports_dir.parent))
    original_mtimes = {path: path.stat().st_mtime_ns for path in reports_dir.iterdir()}
    assert (
        jobs.extract_archives(
            spark, str(downloads_dir), str(reports_dir.parent)
        ).count()
        == 3
    )
    assert original_mtimes and original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }
    assert read_folder_files(reports_dir) == {
        "a.csv": b"a",
        "b.csv": b"b",
        "shared.csv": b"wins",
    }
    assert not list(reports_dir.parent.glob("_drafts*"))


def test_archive_with_corrupt_last_member_yields_no_records(spark, tmp_path):
    corrupt_zip = make_zip({"good.csv": PRICE_REPORT, "note.txt": "intact"}).replace(
        b"intact", b"broken"
    )
    status_df = jobs.stream_ingest_archives(
        spark, write_archives(tmp_path, {"a.zip": corrupt_zip})
    )
    assert_rows(status_df, [("a.zip", "corrupt", 0, 0)])


def test_audit_detects_incomplete_reports_in_valid_archive(spark, tmp_path):
    members = {
        "whole #1.CSV": PRICE_REPORT + "\n",
        "deep/cut.csv": PRICE_REPORT[:-30],
        "page.csv": "<html>\n</html>",
        "empty.csv": "",
        "_x.csv": PRICE_REPORT,
        ".z.csv": PRICE_REPORT,
    }
    audit_df = jobs.audit_extracted_reports(
        spark, write_archives(tmp_path, {"a.zip": make_zip(members)})
    )
    assert_rows(
        audit_df.drop("archive_name"),
        [
            *(
                (name, 103, 100, True, True)
                for name in ("whole #1.CSV", "_x.csv", ".z.csv")
            ),
            ("cut.csv", 102, 100, True, False),
            ("page.csv", 2, 0, False, False),
            ("empty.csv", 0, 0, False, False),
        ],
    )


def test_zipped_reports_match_brute_force(spark, data_dir):
    measures = {
        "DISPATCHPRICE": "RRP",
        "TRADINGPRICE": "RRP",
        "DISPATCHREGIONSUM": "TOTALDEMAND",
    }
    daily_values = defaultdict(list)
    for name, members in read_sample_archives(data_dir).items():
        dataset = name.split("_")[2]
        for _, data in members if members and dataset in measures else []:
            for timestamp, region, value in brute_force.parse_report_values(
                data.decode(), measures[dataset]
            ):
                daily_values[dataset, timestamp.date(), region].append(value)
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in daily_values.items()
    }
    expected = [
        (
            *key,
            len(daily_values[key]),
            fmean(non_null_values[key]) if non_null_values[key] else None,
        )
        for key in daily_values
    ]
    assert_rows(jobs.read_zipped_reports(spark, data_dir), expected)


def test_any_read_error_skips_entire_member_or_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 300)
    members = {
        "good.csv": PRICE_REPORT,
        "late_fault.csv": PRICE_REPORT + "\nD,,,,,,,",
        "empty.csv": "",
        "binary.csv": b"\xff\n\xfe",
    }
    contents = {
        "PUBLIC_DVD_DISPATCHPRICE_1.zip": make_zip(members),
        "PUBLIC_DVD_DISPATCHPRICE_2#.zip": make_zip(
            {"good.csv": PRICE_REPORT, "note.txt": "intact"}
        ).replace(b"intact", b"broken"),
        "PUBLIC_DVD_DISPATCHPRICE_3.zip": make_zip(members)[:-30],
        "PUBLIC_DVD_PREDISPATCHPRICE_D_4.zip": make_zip(members),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    daily_df = jobs.read_zipped_reports(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(daily_df, [("DISPATCHPRICE", date(2020, 1, 1), "R1", 100, 49.5)])
    skipped = spark.read.parquet(str(tmp_path / "out/skipped_inputs")).collect()
    assert {row.member_path or row.archive_name for row in skipped} == {
        *list(members)[1:],
        *list(contents)[1:3],
    }


def test_streamed_archives_match_brute_force(spark, data_dir):
    expected = [
        (
            name,
            "corrupt" if members is None else "loaded",
            len(members or []),
            sum(
                line.startswith(b"D,")
                for _, data in members or []
                for line in data.split(b"\n")
            ),
        )
        for name, members in read_sample_archives(data_dir).items()
    ]
    assert_rows(jobs.stream_ingest_archives(spark, data_dir), expected)
