from __future__ import annotations

import shutil
from pathlib import Path

import pandas as pd
import pytest

from gridpanel import jobs
from gridpanel.plans.study import run
from gridpanel.plans.study.panel import read_stored_panel
from gridpanel.schemas import MARKET_DATASETS
from gridpanel.storage.files import Location
from tests.support import assert_matches_sql, assert_rows, query_expected, write_tables


def unpack_raw_files(data_dir: str, output_dir: Path) -> str:
    """Reconstruct the raw file directory from the landed_lines table."""
    lines_pdf = pd.read_parquet(f"{data_dir}/landed_lines.parquet").sort_values(
        "line_no"
    )
    for path, file_lines in lines_pdf.groupby("file_path").line_text:
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes("\n".join(file_lines).encode())
    for table in ("substation_gazetteer", "market_regions"):
        shutil.copyfile(f"{data_dir}/{table}.parquet", output_dir / f"{table}.parquet")
    return str(output_dir)


def load_with_sql(data_dir: str, output_dir: Path) -> str:
    """Parse landed lines with DuckDB into the input tables for the panel's reference SQL."""
    write_tables(output_dir)
    for table in ("substation_gazetteer", "market_regions"):
        shutil.copyfile(f"{data_dir}/{table}.parquet", output_dir / f"{table}.parquet")
    date_parts = ", ".join(
        f"{part}(obs_date) AS obs_{part}" for part in ("year", "month", "day")
    )
    run_keys = (
        "obs_date AS settlementdate, 1 AS runno, 0 AS intervention, NULL AS lastchanged"
    )
    table_queries = {
        "outage_detail": ("read_outage_reports", "*"),
        "weather_readings": (
            "read_weather_files",
            f"file_name, line_no, reading, {date_parts}",
        ),
        **{
            dataset.table: (
                f"{dataset.table}_daily",
                f"* EXCLUDE (obs_date), {run_keys}",
            )
            for dataset in MARKET_DATASETS
        },
    }
    for table, (query_name, columns) in table_queries.items():
        query_expected(data_dir, query_name).select(columns).to_parquet(
            str(output_dir / f"{table}.parquet")
        )
    return str(output_dir)


def test_load_raw_files_produces_inputs_for_downstream_jobs(spark, data_dir, tmp_path):
    tables_dir = str(tmp_path / "tables")
    row_counts = dict(jobs.load_raw_files(spark, data_dir, tables_dir).collect())
    assert row_counts["dispatch_price"] == len(
        query_expected(data_dir, "merge_dispatch_reports")
    )
    assert (
        spark.read.parquet(f"{tables_dir}/region_summary.parquet").dropna().count() > 0
    )
    assert (
        pd.read_parquet(f"{tables_dir}/weather_readings.parquet").site_no.notna().all()
    )
    copied_pdf, source_pdf = (
        pd.read_parquet(f"{d}/report_archives.parquet") for d in (tables_dir, data_dir)
    )
    assert_rows(
        copied_pdf.values,
        source_pdf[source_pdf.archive_name.str.endswith(".zip")].values,
    )
    reference_dir = load_with_sql(data_dir, tmp_path / "loaded")
    assert_matches_sql(
        jobs.master_panel(spark, tables_dir), reference_dir, "master_panel"
    )
    with pytest.raises(ValueError, match="must differ"):
        jobs.load_raw_files(spark, tables_dir, tables_dir)


def test_study_from_raw_files_resumes_after_crash(
    spark, data_dir, tmp_path, monkeypatch
):
    raw_dir = unpack_raw_files(data_dir, tmp_path / "raw")
    output_dir = f"{raw_dir}/results"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(run, "region_days", lambda *_: 1 / 0)
        jobs.run_study(spark, raw_dir, output_dir)
    for completed_step in (
        "read_market_days",
        "parse_weather_files",
        "parse_outage_reports",
    ):
        monkeypatch.delattr(run, completed_step)
    result_df = jobs.run_study(spark, raw_dir, output_dir)

    reference_dir = load_with_sql(data_dir, tmp_path / "loaded")
    flags = query_expected(reference_dir, "extreme_weather_flags").select(
        "obs_date", "regionid", *run.FLAGS
    )
    expected = query_expected(reference_dir, "study_panel").join(
        flags, "obs_date, regionid"
    )
    assert_rows(result_df, expected.select(*result_df.columns).fetchall())
    for table, query_name in {
        "master_panel": "master_panel",
        "substation_mapping": "substation_region_mapping",
        "correlations_by_season": "seasonal_correlation",
        "monthly_trends": "monthly_region_trends",
    }.items():
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{table}"), reference_dir, query_name
        )
    demand_stats_df = spark.read.parquet(f"{output_dir}/box_plots").where(
        "measure = 'totaldemand'"
    )
    assert_rows(
        demand_stats_df.drop("flag", "measure"),
        query_expected(reference_dir, "demand_by_outage_day").fetchall(),
    )


def test_read_stored_panel_accepts_externally_written_csv(spark, data_dir, tmp_path):
    panel_pdf = query_expected(data_dir, "master_panel").df()
    edited_pdf = (
        panel_pdf[panel_pdf.columns[::-1]]
        .astype({"outage_count": float})
        .assign(note='a,\n"b"')
    )
    edited_pdf.to_csv(tmp_path / "panel.csv", na_rep="NaN")
    stored_df = read_stored_panel(Location(spark, tmp_path / "panel.csv"))
    assert_matches_sql(stored_df, data_dir, "master_panel")


def test_export_has_expected_control_totals_partitions_and_sort_order(
    spark, data_dir, tmp_path
):
    output_dir = tmp_path / "export"
    reference_dir = load_with_sql(data_dir, tmp_path / "loaded")
    totals = jobs.export_study_tables(spark, data_dir, str(output_dir)).collect()
    expr_by_type = {
        "VARCHAR": "strlen({})",
        "DATE": "epoch({})",
        "TIMESTAMP": "epoch({})",
    }
    expected_tables = {
        "dispatch_merged": query_expected(data_dir, "merge_dispatch_reports").select(
            "* EXCLUDE (file_path, line_no)"
        ),
        "flagged_panel": query_expected(reference_dir, "extreme_weather_flags"),
    }
    for name in (f"{dataset.table}_daily" for dataset in MARKET_DATASETS):
        expected_tables[name] = query_expected(data_dir, name)
    for name in (
        "weather_daily",
        "substation_region_mapping",
        "enrich_outages",
        "master_panel",
    ):
        expected_tables[name] = query_expected(reference_dir, name)
    for name, table in expected_tables.items():
        expected = []
        for column, dtype in zip(table.columns, table.types):
            value_expr = expr_by_type.get(str(dtype), "abs({}::DOUBLE)").format(column)
            column_totals = table.aggregate(
                f"count(*), count({column}), coalesce(sum({value_expr}), 0)"
            )
            expected.append((name, column, *column_totals.fetchall()[0]))
        assert_rows(
            [row for row in totals if row[0] == name and row[1] in table.columns],
            expected,
        )

    assert len({row.table_name for row in totals}) == 13
    cities = set(expected_tables["weather_daily"].df().city)
    assert len(list(output_dir.glob("weather_daily/series=*"))) == len(cities)
    for name, sort_keys in {
        "summary_merged": ["regionid", "settlementdate"],
        "outages_daily": ["obs_date"],
        "flagged_panel": ["regionid", "obs_date"],
    }.items():
        parts = map(pd.read_csv, sorted(output_dir.glob(f"{name}/part-*.csv")))
        written_pdf = pd.concat(parts, ignore_index=True)[sort_keys]
        assert written_pdf.equals(written_pdf.sort_values(sort_keys, ignore_index=True))
