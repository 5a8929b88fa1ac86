"""Tests for reading CSV files exported by other tools. All tables are synthetic."""

from __future__ import annotations

import csv
import io
import random
from dataclasses import astuple, replace
from datetime import date

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from gridpanel import jobs
from gridpanel.cli import main
from gridpanel.plans.study.handover import DailyTablePaths
from gridpanel.plans.study.panel import PANEL_MEASURES
from gridpanel.sources.headed_csv import read_named_columns
from gridpanel.sources.tables import read_table
from gridpanel.storage.files import Location
from tests.support import assert_matches_sql, assert_rows, query_expected, write_files

DAY = date(2020, 1, 1)
EMPTY_TABLES = dict.fromkeys(astuple(DailyTablePaths()), "Date,RegionID\n")


def to_csv_text(*rows) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize("remark", ["plain", "two\nlines"])
def test_ignores_column_order_and_extra_columns(spark, tmp_path, remark):
    header = [
        "State_Name",
        remark,
        "voltage_kv",
        "STATION_NAME",
        "station_name",
        "station_no",
    ]
    rows = [
        ["East", remark, "66.0", "other", " Fern, ", 1],
        [],
        header,
        ["West", "", "", "", ""],
    ]
    write_files(
        tmp_path, {"substation_gazetteer.csv": "\ufeff" + to_csv_text(header, *rows)}
    )
    stations_df = read_table(spark, str(tmp_path), "substation_gazetteer")
    assert_rows(stations_df, [(1, " Fern, ", "East", 66), (None, None, "West", None)])


def test_resolves_headers_per_file(spark, tmp_path, configure, as_on_a_cluster):
    configure("spark.sql.files.maxPartitionBytes", 1500)
    rng = random.Random(1)
    files = {"_SUCCESS": "", "_notes": "not a table"}
    expected = []
    alphabets = {"1": 'x ,"\\é', "2.csv": 'x,"\n', "_3.csv": "x", ".4.CSV": "x\n"}
    for name, alphabet in alphabets.items():
        header = rng.sample("abcd", 4)
        rows = [
            ["".join(rng.choices(alphabet, k=3)) for _ in header] for _ in range(200)
        ]
        files[name] = to_csv_text(header, *rows)
        expected += [
            (name, row[header.index("a")], row[header.index("b")], None) for row in rows
        ]
    folder = Location(spark, write_files(tmp_path, files))
    assert_rows(
        read_named_columns(folder, ["a", "b", "absent"], optional=["absent"]), expected
    )
    assert read_named_columns(folder / "_3.csv", ["a"]).count() == 200


def test_filter_on_typed_column_is_not_applied_to_header_row(spark, tmp_path):
    text = "is_holdout,station_no,substationid\ntrue,1,A\nfalse,2,B"
    folder = write_files(tmp_path, {"checked_substations.csv": text})
    checked_df = read_table(spark, folder, "checked_substations")
    assert_rows(checked_df.where("station_no > 1"), [("B", 2, False)])
    join_keys_df = spark.range(2, 5).toDF("station_no")
    assert_rows(checked_df.join(join_keys_df, "station_no"), [(2, "B", False)])


def test_jobs_run_on_reordered_csv_tables(spark, data_dir, tmp_path):
    for table_name in ("outage_detail", "substation_gazetteer", "market_regions"):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        pyarrow.csv.write_csv(
            table.select(table.column_names[::-1]), tmp_path / f"{table_name}.csv"
        )
    assert_matches_sql(
        jobs.outages_daily(spark, str(tmp_path)), data_dir, "outages_daily"
    )


def test_csv_without_multiline_fields_is_read_without_shuffle(spark, tmp_path):
    write_files(
        tmp_path,
        {"market_regions.csv": 'city,state_name,regionid\nelm,"East, Vale",R1'},
    )
    regions_df = read_table(spark, str(tmp_path), "market_regions")
    assert_rows(regions_df, [("R1", "elm", "East, Vale")])
    plan = regions_df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan text" in plan and "partitioning" not in plan


@pytest.mark.parametrize("remark", ["plain", '"two\nlines"'])
@pytest.mark.parametrize(
    ("text", "refusal"),
    [
        ("remark,substationid,station_no\n{},A,1", "no column headed is_holdout"),
        (
            "remark,substationid,station_no,is_holdout\n{},A,1.5,true",
            "station_no is not of type",
        ),
        (
            "remark,substationid,station_no,is_holdout\n{},A,1,true,",
            "longer than its header",
        ),
    ],
)
def test_rejects_table_with_schema_mismatch(spark, tmp_path, text, refusal, remark):
    write_files(tmp_path, {"checked_substations.csv": text.format(remark)})
    with pytest.raises(Exception, match=refusal):
        read_table(spark, str(tmp_path), "checked_substations").collect()


def test_join_daily_tables_builds_panel_and_overwrites_on_rerun(spark, tmp_path):
    tables = {
        "weather_daily.csv": 'n,MaxTemp,RegionID,Date\n"a\nb",NaN,R1,2020-01-01\n,9,,2020-01-01',
        "outages_daily.csv": "Date,RegionID,OutageCount\n2020-01-01 00:00:00,R1,2.0",
        "dispatch_price_daily.csv": "RRP,ROP,REGIONID,DATE\n-5,7,R1,2020-01-01\n,1,r1 ,2030-01-01",
        "elsewhere/trading.csv": "DATE,REGIONID,RRP\n2020-01-01,R1,6",
    }
    folder = write_files(tmp_path, EMPTY_TABLES | tables)
    output_dir = str(tmp_path / "out")
    paths = replace(DailyTablePaths(), trading_price=f"{folder}/elsewhere/trading.csv")
    assert_rows(
        jobs.join_daily_tables(spark, folder, output_dir, paths),
        [
            (DAY, "R1", None, None, None, 2, None, -5.0, 6.0, None, 4, 4, 20.0),
            (date(2030, 1, 1), "r1 ", *[None] * 8, 1, 1, 1.0),
        ],
    )
    main(
        [
            "join_daily_tables",
            folder,
            "--output",
            output_dir,
            "--dispatch-price",
            "outages_daily.csv",
        ]
    )
    panel_df = spark.read.parquet(f"{output_dir}/master_panel")
    assert (
        panel_df.columns == ["obs_date", "regionid", *PANEL_MEASURES]
        and panel_df.count() == 1
    )


@pytest.mark.parametrize(
    ("text", "refusal"),
    [
        ("Date,Region,rrp\n", "no column headed regionid"),
        ("", "has no header"),
        (
            "Date,RegionID\n2020-01-01,R1\n2020-01-01,R1",
            "trading_price table repeats R1",
        ),
    ],
)
def test_rejects_daily_table_with_missing_key_columns_or_duplicate_keys(
    spark, tmp_path, text, refusal
):
    folder = write_files(tmp_path, EMPTY_TABLES | {"trading_price_daily.csv": text})
    with pytest.raises(ValueError, match=refusal):
        jobs.join_daily_tables(spark, folder, folder)
    assert not (tmp_path / "master_panel").exists()


def test_join_daily_tables_matches_pandas_outer_join(spark, data_dir, tmp_path):
    join_keys = ["obs_date", "regionid"]
    expected = None
    for name in astuple(DailyTablePaths()):
        table = (
            query_expected(data_dir, name.removesuffix(".csv"))
            .df()
            .dropna(subset="regionid")
        )
        export_table = table.rename(columns={"obs_date": "date"}).rename(
            columns=str.upper
        )
        export_table[export_table.columns[::-1]].to_csv(tmp_path / name)
        expected = (
            table
            if expected is None
            else expected.merge(table, on=join_keys, how="outer")
        )
    jobs.join_daily_tables(spark, str(tmp_path), str(tmp_path))
    expected = expected.assign(obs_date=expected.obs_date.dt.date)[
        [*join_keys, *PANEL_MEASURES]
    ]
    expected_rows = (
        expected.astype(object).where(expected.notna(), None).itertuples(index=False)
    )
    assert_rows(spark.read.parquet(str(tmp_path / "master_panel")), expected_rows)
