"""Tests for parsing raw report and weather files. All inputs, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date

import pytest

from gridpanel import jobs
from gridpanel.plans.market.daily import compute_daily_means
from gridpanel.schemas import DISPATCH_PRICE, MARKET_DATASETS, get_schema_ddl
from gridpanel.sources import hidden_files, landing, multiline
from gridpanel.sources.multiline import join_continued_lines
from gridpanel.sources.outage_reports import parse_outage_reports, parse_status_codes
from gridpanel.sources.reports import (
    is_record,
    read_market_days,
    read_market_reports,
    validate_reports,
)
from gridpanel.sources.weather_files import parse_weather_files
from tests.support import (
    assert_rows,
    parse_ts,
    make_df,
    make_landed_lines,
    report,
    write_tables,
)

NOON = '"2020/01/01 12:00:00"'
MARKET_FILES = {
    "DISPATCHPRICE/a#1 [x].CSV": report(
        "SETTLEMENTDATE,REGIONID,RRP,ROP", f"{NOON},R1,10,1", f"{NOON},R1,N/A"
    ),
    "DISPATCHPRICE/b+c%.csv": report(
        'NOTE,"RRP",REGIONID,SETTLEMENTDATE',
        f'"x, ""y""",30, R1,{NOON}',
        ",5,,soon",
        line_end="\r\n",
    ),
    "DISPATCHPRICE/long.csv": report(
        "SETTLEMENTDATE,REGIONID,RRP", f"{NOON},R1,7", f"{NOON},R1,7,"
    ),
    "DISPATCHPRICE/keyless.csv": report("settlementdate,REGIONID,RRP", f"{NOON},R1,7"),
    "DISPATCHPRICE/page.csv": "<html>\n<p>Not found</p>",
    "DISPATCHPRICE/draft.csv.tmp": report(
        "SETTLEMENTDATE,REGIONID,RRP", f"{NOON},R1,7"
    ),
    "DISPATCHPRICE/old/nested.csv": report(
        "SETTLEMENTDATE,REGIONID,RRP", f"{NOON},R1,7"
    ),
    "TRADINGPRICE/unreadable.csv": report("SETTLEMENTDATE,REGIONID,RRP", "soon,R1,7"),
    "TRADINGPRICE/cut.csv": report("SETTLEMENTDATE,REGIONID,RRP", ",R1,7").rsplit(
        "\n", 1
    )[0],
}


def make_lines_df(spark, files):
    rows = make_landed_lines(files)
    random.Random(0).shuffle(rows)
    return make_df(spark, get_schema_ddl("landed_lines"), rows)


def test_validation_assigns_first_matching_verdict_per_file(spark):
    assert_rows(
        validate_reports(make_lines_df(spark, MARKET_FILES), MARKET_DATASETS).drop(
            "dataset"
        ),
        [
            ("DISPATCHPRICE/a#1 [x].CSV", "accepted", 2, 0, True),
            ("DISPATCHPRICE/b+c%.csv", "accepted", 2, 1, True),
            ("DISPATCHPRICE/long.csv", "long_record", 2, None, True),
            ("DISPATCHPRICE/keyless.csv", "missing_key", 1, None, True),
            ("DISPATCHPRICE/page.csv", "no_header", 0, None, False),
            ("DISPATCHPRICE/draft.csv.tmp", "not_csv", 1, None, True),
            ("TRADINGPRICE/unreadable.csv", "bad_time", 1, None, True),
            ("TRADINGPRICE/cut.csv", "accepted", 1, 1, False),
        ],
    )


def test_columns_are_matched_by_name_in_each_file(spark, as_on_a_cluster):
    lines_df = make_lines_df(spark, MARKET_FILES)
    records_df, skipped_df = read_market_reports(
        lines_df, DISPATCH_PRICE, DISPATCH_PRICE.measures
    )
    noon = parse_ts("2020-01-01 12:00")
    assert_rows(
        records_df.select("line_no", "settlementdate", "regionid", "rrp", "rop"),
        [
            (3, noon, "R1", 10, 1),
            (4, noon, "R1", None, None),
            (3, noon, " R1", 30, None),
            (4, None, None, 5, None),
        ],
    )
    assert sorted(row.verdict for row in skipped_df.collect()) == [
        "long_record",
        "missing_key",
        "no_header",
    ]


def test_rerun_overwrites_daily_tables_without_reingesting_them(spark, tmp_path):
    data_dir = write_tables(tmp_path, landed_lines=make_landed_lines(MARKET_FILES))
    for _ in range(2):
        daily_df = jobs.dispatch_price_daily(spark, data_dir, data_dir)
    assert_rows(daily_df.select("regionid", "rrp"), [("R1", 10), (" R1", 30)])
    cleaned_df, merged_df = (
        spark.read.parquet(f"{data_dir}/{name}") for name in ("cleaned", "merged")
    )
    assert_rows(
        cleaned_df.groupBy("source_file").count(), [("a#1 [x].CSV", 2), ("b+c%.csv", 2)]
    )
    assert [row.regionid for row in merged_df.collect()] == [" R1", "R1", "R1", None]
    assert spark.read.parquet(f"{data_dir}/skipped_files").count() == 3


def test_all_lines_of_rejected_files_are_quarantined(spark, tmp_path):
    data_dir = write_tables(tmp_path, landed_lines=make_landed_lines(MARKET_FILES))
    verdicts = {
        row.file_path: row.verdict
        for row in jobs.quarantine_reports(spark, data_dir, data_dir).collect()
    }
    rejected_files = {
        path: MARKET_FILES[path]
        for path, verdict in verdicts.items()
        if verdict != "accepted"
    }
    expected = [
        (*line, verdicts[line[0]]) for line in make_landed_lines(rejected_files)
    ]
    assert_rows(spark.read.parquet(f"{data_dir}/quarantine"), expected)


def test_line_numbers_are_continuous_across_splits(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(hidden_files, "SPLIT_BYTES", 3001)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    files = {path: text for path, text in MARKET_FILES.items() if path.count("/") == 1}
    files["VOLUME#1.CSV"] = "\n".join(f"{i},é\r" if i % 7 else "" for i in range(2000))
    files |= {
        "_VOLUME.CSV": files["VOLUME#1.CSV"],
        "weather/.a b.csv": "x\n\ny",
        "_k=v.csv": "z",
    }
    landing_dir = tmp_path / "landing [1] 100%"
    for path, text in {**files, "notes.txt": "x", "results/part-0.csv": "x"}.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(text.encode())
    assert_rows(landing.read_lines(spark, str(landing_dir)), make_landed_lines(files))

    lines_df = landing.read_lines(
        spark,
        str(landing_dir),
        landing.get_file_patterns(DISPATCH_PRICE),
        is_record("I"),
    )
    dispatch_lines = [
        line
        for line in make_landed_lines(files)
        if line[0].startswith("DISPATCHPRICE/")
    ]
    assert_rows(
        lines_df,
        [
            (path, line_no if text[:2] == "I," else None, text)
            for path, line_no, text in dispatch_lines
        ],
    )


@pytest.mark.parametrize(
    "dataset", MARKET_DATASETS[:2], ids=lambda dataset: dataset.table
)
def test_preaggregated_daily_means_match_record_level_means(spark, dataset):
    lines_df = make_lines_df(spark, MARKET_FILES)
    records_df, expected_skipped_df = read_market_reports(
        lines_df, dataset, dataset.daily_measures
    )
    daily_df, skipped_df = read_market_days(lines_df, dataset)
    assert_rows(
        daily_df, compute_daily_means(records_df, dataset.daily_measures).collect()
    )
    assert_rows(skipped_df, expected_skipped_df.collect())


@pytest.mark.parametrize("block_size", [1, 7])
def test_record_boundaries_match_csv_module(
    spark, monkeypatch, as_on_a_cluster, block_size
):
    monkeypatch.setattr(multiline, "LINES_PER_BLOCK", block_size)
    rng = random.Random(block_size)
    files = {name: "".join(rng.choices('D,,"x\n', k=1500)) + "x" for name in "abc"}
    expected = []
    for name, text in files.items():
        reader = csv.reader(io.StringIO(text))
        start_index = 0
        for _ in reader:
            expected.append(
                (
                    name,
                    start_index + 1,
                    "\n".join(text.split("\n")[start_index : reader.line_num]),
                )
            )
            start_index = reader.line_num
    assert_rows(join_continued_lines(make_lines_df(spark, files)), expected)


def test_multiline_record_size_limit_is_enforced(spark, configure, monkeypatch):
    monkeypatch.setattr(multiline, "LINES_PER_BLOCK", 4)
    unclosed_record = 'b,"never closed' + "\nc,\u00e9" * 20
    lines_df = make_lines_df(spark, {"x.csv": f'a,"two\nlines"\n{unclosed_record}'})
    size_bytes = len(unclosed_record.encode())
    configure(multiline.RECORD_LIMIT_SETTING, size_bytes)
    expected = [("x.csv", 1, 'a,"two\nlines"'), ("x.csv", 3, unclosed_record)]
    assert_rows(join_continued_lines(lines_df), expected)
    configure(multiline.RECORD_LIMIT_SETTING, size_bytes - 1)
    with pytest.raises(ValueError, match=f"line 3 of x.csv has {size_bytes} bytes"):
        join_continued_lines(lines_df)


def test_outage_fields_are_parsed_by_position(spark):
    reason = '"one\r\nD,two, ""quoted"" \\"'
    files = {
        "x#network#outagedetail#2.csv": report(
            "WRONG",
            f"7, 007 ,,,,,,,,1.5,9999999999,,,{reason},1,,,,8,extra",
            "x",
            line_end="\r\n",
        ),
        "old/NETWORK_OUTAGEDETAIL.CSV": report("OUTAGEID", "1"),
        "NETWORK_OUTAGEDETAIL.txt": report("OUTAGEID", "2"),
    }
    columns = [
        "outageid",
        "substationid",
        "resubmitoutageid",
        "recalltimeday",
        "reason",
        "elementid",
    ]
    assert_rows(
        parse_outage_reports(make_lines_df(spark, files)).select(columns),
        [(7, " 007 ", None, None, 'one\r\nD,two, "quoted" \\', 8), (None,) * 6],
    )


def test_record_prefix_may_duplicate_a_column_name(spark):
    record_prefix = "NETWORK,OUTAGESTATUSCODE,1"
    text = f'C\nI,{record_prefix},DESCRIPTION,OUTAGESTATUSCODE\r\nD,{record_prefix},"Off, for now",OFF\r'
    codes_df = parse_status_codes(
        make_lines_df(spark, {"A#NETWORK_OUTAGESTATUSCODE#1.CSV": text})
    )
    assert_rows(codes_df, [("OFF", "Off, for now")])


def test_weather_files_are_parsed_with_per_file_headers(spark):
    files = {
        "weather/Port_Ash_MaxTemp.CSV": (
            'Day,Month,Year,"Top Temperature, C",Days of temperature\r\n'
            "01,02,2020,31.5,1\r\n\r\n30,2,2020,nan,1"
        ),
        "weather/elm_rainfall.csv": "Year,Month,Day,Temperature,Quality,Site\n2020,1,1,20,Y,080",
        "weather/_rainfall.csv": "Year,Month,Day,Rainfall\n2020,1,1,2",
        "weather/elm_sunshine.csv": "Year,Month,Day,Rainfall\n2020,1,1,2",
    }
    observations_df = parse_weather_files(make_lines_df(spark, files))
    assert_rows(
        observations_df.select("site_no", "quality"),
        [(None, None), (None, None), (80, "Y")],
    )
    assert_rows(
        observations_df.drop("site_no", "quality"),
        [
            ("Port_Ash_MaxTemp.CSV", 2, "port_ash", "maxtemp", date(2020, 2, 1), 31.5),
            ("Port_Ash_MaxTemp.CSV", 4, "port_ash", "maxtemp", None, None),
            ("elm_rainfall.csv", 2, "elm", "rainfall", date(2020, 1, 1), None),
        ],
    )
