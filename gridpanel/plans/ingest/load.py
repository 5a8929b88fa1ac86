"""Load raw files into the input tables used by all downstream jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.reshape import union_by_name
from gridpanel.schemas import MARKET_DATASETS, TABLES, MarketDataset
from gridpanel.sources.archives import read_archives, with_zip_bytes
from gridpanel.sources.landing import read_lines
from gridpanel.sources.outage_reports import parse_outage_reports
from gridpanel.sources.reports import MARKET_KEYS, read_market_reports
from gridpanel.sources.tables import read_table, resolve_table_location
from gridpanel.sources.weather_files import parse_weather_files
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import OutputFolder

_LOOKUP_TABLES = ("market_regions", "substation_gazetteer", "checked_substations")


def load_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw files into Parquet tables and return each table's row count.

    The output directory can be used as ``data_dir`` by other jobs. Records are cast to the table
    schema but not cleaned, and archives are copied without extraction. Invalid files are reported
    in ``skipped_<table>_files``.
    """
    out = OutputFolder(spark, output_dir)
    if out.location.uri() == Location(spark, data_dir).uri():
        raise ValueError("the output folder must differ from the data folder")
    lines = read_lines(spark, data_dir)
    builders = {
        "landed_lines": lambda: lines,
        "report_archives": lambda: with_zip_bytes(read_archives(spark, data_dir)),
        "outage_detail": partial(parse_outage_reports, lines),
        "weather_readings": partial(_parse_weather_readings, lines),
        **{
            ds.table: partial(_parse_market_records, lines, ds, out)
            for ds in MARKET_DATASETS
        },
        **{
            name: partial(read_table, spark, data_dir, name)
            for name in _LOOKUP_TABLES
            if resolve_table_location(spark, data_dir, name).exists()
        },
    }

    def load_table(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        cast_exprs = (
            f"try_cast({column} AS {dtype}) AS {column}"
            for column, dtype in TABLES[name].items()
        )
        written_df = out.write(f"{name}.parquet", build_df().selectExpr(*cast_exprs))
        return written_df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")

    return union_by_name(
        run_concurrently(
            spark, *(partial(load_table, *item) for item in builders.items())
        )
    )


def _parse_weather_readings(lines: DataFrame) -> DataFrame:
    date_parts = (
        f"{part}(obs_date) AS obs_{part}" for part in ("year", "month", "day")
    )
    return parse_weather_files(lines).selectExpr("*", *date_parts)


def _parse_market_records(
    lines: DataFrame, dataset: MarketDataset, out: OutputFolder
) -> DataFrame:
    columns = [name for name in TABLES[dataset.table] if name not in MARKET_KEYS]
    records, skipped = read_market_reports(lines, dataset, columns)
    out.report(f"skipped_{dataset.table}_files", skipped)
    return records
