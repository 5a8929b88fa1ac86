"""Parse outage reports, outage status codes and weather files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpanel.sources.landing import (
    TOP_LEVEL_FILE_PATTERNS,
    WEATHER_FILE_PATTERNS,
    read_lines,
)
from gridpanel.sources.outage_reports import parse_outage_reports, parse_status_codes
from gridpanel.sources.weather_files import parse_weather_files
from gridpanel.storage.outputs import OutputFolder


def read_outage_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all outage report files and write the uncleaned records to ``outage_records``."""
    records = parse_outage_reports(read_lines(spark, data_dir, TOP_LEVEL_FILE_PATTERNS))
    return OutputFolder(spark, output_dir).write("outage_records", records)


def outage_status_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the outage status codes and their descriptions and write them to ``status_codes``."""
    codes = parse_status_codes(read_lines(spark, data_dir, TOP_LEVEL_FILE_PATTERNS))
    return OutputFolder(spark, output_dir).write("status_codes", codes)


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city, measure, date and reading for each data line in the weather files."""
    lines = read_lines(spark, data_dir, WEATHER_FILE_PATTERNS)
    return parse_weather_files(lines).drop("site_no", "quality")
