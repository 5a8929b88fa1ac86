"""Monthly market reports: validation, schema drift, and cleaned, merged and daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.text import base_name, top_level_dir
from gridpanel.operators.parallel import run_concurrently
from gridpanel.plans.market.daily import compute_daily_means
from gridpanel.schemas import (
    DISPATCH_PRICE,
    MARKET_DATASETS,
    REGION_SUMMARY,
    TRADING_PRICE,
    MarketDataset,
)
from gridpanel.sources.landing import get_file_patterns, is_in_folders, read_lines
from gridpanel.sources.reports import (
    ENVELOPE_FIELDS,
    is_csv_file,
    is_record,
    read_market_reports,
    parse_report_headers,
    validate_reports,
)
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import Lookup

MERGED_ORDER = ("regionid", "settlementdate")


def dispatch_price_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily mean dispatch prices per region from the raw reports."""
    lines = read_lines(spark, data_dir, get_file_patterns(DISPATCH_PRICE))
    return load_market_dataset(lines, DISPATCH_PRICE, output_dir)


def trading_price_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily mean trading prices per region, skipping reports with invalid timestamps."""
    lines = read_lines(spark, data_dir, get_file_patterns(TRADING_PRICE))
    return load_market_dataset(lines, TRADING_PRICE, output_dir)


def region_summary_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily mean demand and supply per region from the raw reports."""
    lines = read_lines(spark, data_dir, get_file_patterns(REGION_SUMMARY))
    return load_market_dataset(lines, REGION_SUMMARY, output_dir)


def load_market_dataset(
    lines: DataFrame, dataset: MarketDataset, output_dir: str | None = None
) -> DataFrame:
    """Write a dataset's ``skipped_files`` and its ``cleaned``, ``merged`` and ``daily`` tables.

    ``cleaned`` is partitioned by source file and ``merged`` is sorted by region and timestamp.
    Returns the daily means, computed without deduplicating records or files.
    """
    spark = lines.sparkSession
    out = OutputFolder(spark, output_dir)
    cleaned, skipped = read_market_reports(lines, dataset, dataset.measures)
    daily, *_ = run_concurrently(
        spark,
        lambda: out.write(
            "daily", compute_daily_means(cleaned, dataset.daily_measures)
        ),
        lambda: out.write("merged", cleaned, order_by=MERGED_ORDER),
        lambda: out.write_per_value(
            "cleaned", cleaned, "source_file", base_name("file_path")
        ),
        lambda: out.report("skipped_files", skipped),
    )
    return daily


def merge_dispatch_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all dispatch price records into one schema, keeping the source file and line number.

    Records with an unparseable timestamp or a null region are kept and sort last in ``merged``.
    """
    out = OutputFolder(spark, output_dir)
    lines = read_lines(spark, data_dir, get_file_patterns(DISPATCH_PRICE))
    records, skipped = read_market_reports(
        lines, DISPATCH_PRICE, DISPATCH_PRICE.measures
    )
    out.report("skipped_files", skipped)
    return out.write("merged", records, order_by=MERGED_ORDER)


def quarantine_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return validation results per market file; write rejected files' lines to ``quarantine``."""
    out = OutputFolder(spark, output_dir)
    lines = read_lines(spark, data_dir, get_file_patterns(*MARKET_DATASETS))
    results = Lookup(validate_reports(lines, MARKET_DATASETS))
    rejected = results.join_side.filter("verdict != 'accepted'").select(
        "file_path", "verdict"
    )
    out.write("quarantine", lines.join(rejected, "file_path"))
    return results.rows


def report_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files with and without each dataset column, and report its min and max position."""
    dir_filter = is_in_folders(*(dataset.name for dataset in MARKET_DATASETS))
    lines = read_lines(
        spark, data_dir, get_file_patterns(*MARKET_DATASETS), numbered=is_record("I")
    )
    headers = parse_report_headers(lines.filter(dir_filter & is_csv_file()))
    by_header = headers.groupBy(
        top_level_dir("file_path").alias("dataset"), "names"
    ).count()
    totals = by_header.groupBy("dataset").agg(F.expr("sum(count) AS files"))
    position_sql = f"int(array_position(names, column_name)) + {ENVELOPE_FIELDS}"
    column_stats = (
        by_header.selectExpr(
            "*", "explode(array_distinct(array_compact(names))) AS column_name"
        )
        .groupBy("dataset", "column_name")
        .agg(
            F.expr("sum(count) AS files_with"),
            F.expr(f"min({position_sql}) AS min_position"),
            F.expr(f"max({position_sql}) AS max_position"),
        )
    )
    return column_stats.join(totals, "dataset").selectExpr(
        "dataset",
        "column_name",
        "files_with",
        "files - files_with AS files_without",
        "min_position",
        "max_position",
    )
