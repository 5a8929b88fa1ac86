"""Readers for daily weather files named ``<city>_<measure>.csv`` (case-insensitive).

Both readers return observations: ``(file_name, line_no, city, measure, obs_date, reading)``.
``obs_date`` is null if the date fields are not a valid date, and ``reading`` is null if missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.csv_fields import (
    parse_numeric_field,
    parse_text_field,
    parse_text_fields,
)
from gridpanel.functions.numbers import nan_to_null
from gridpanel.functions.text import base_name
from gridpanel.functions.times import date_from_parts
from gridpanel.operators.reshape import with_pushdown_barrier
from gridpanel.schemas import WEATHER_FOLDER, WEATHER_MEASURES
from gridpanel.sources.landing import is_in_folders, repartition_lines
from gridpanel.sources.reports import with_fields
from gridpanel.sources.tables import read_table
from gridpanel.storage.scratch import Lookup

_DATE_COLUMNS = ("Year", "Month", "Day")
_SITE_COLUMN_PATTERN = "(?i)^site$|station number"


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations from the ``weather_readings`` table."""
    return to_observations(read_table(spark, data_dir, "weather_readings"))


def to_observations(readings: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of ``weather_readings`` rows to observations."""
    obs_date = date_from_parts(F.col("obs_year"), F.col("obs_month"), F.col("obs_day"))
    return _select_observations(
        _label_by_file_name(readings), obs_date, nan_to_null("reading")
    )


def parse_weather_files(lines: DataFrame) -> DataFrame:
    """Parse observations from raw files, using the first line of each file as its header.

    The reading comes from the first column whose name contains rainfall or temperature. Also adds
    ``site_no`` and ``quality``, which are null if the header has no such column.
    """
    weather_lines = lines.filter(is_in_folders(WEATHER_FOLDER))
    headers = weather_lines.filter("line_no = 1").withColumns(
        {
            "file_name": base_name("file_path"),
            "names": F.expr(parse_text_fields("line_text")),
        }
    )
    keyword_sql = "IF(measure = 'rainfall', 'rainfall', 'temperature')"
    reading_matches_sql = (
        f"transform(names, name -> contains(lower(name), {keyword_sql}))"
    )
    site_matches_sql = f"transform(names, name -> name RLIKE '{_SITE_COLUMN_PATTERN}')"
    layouts = _label_by_file_name(headers).selectExpr(
        "file_path",
        "file_name",
        "city",
        "measure",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_at"
            for name in _DATE_COLUMNS
        ),
        f"int(array_position({reading_matches_sql}, true)) - 1 AS reading_at",
        f"int(array_position({site_matches_sql}, true)) - 1 AS site_at",
        "int(array_position(transform(names, name -> lower(name)), 'quality')) - 1 AS quality_at",
    )
    data_lines = weather_lines.filter(r"line_no > 1 AND line_text NOT IN ('', '\r')")
    records = with_fields(
        repartition_lines(data_lines).join(Lookup(layouts).join_side, "file_path")
    )
    date_parts = (
        F.expr(parse_text_field(f"get(fields, {name}_at)")) for name in _DATE_COLUMNS
    )
    obs_date = date_from_parts(*(part.try_cast("int") for part in date_parts))
    site = (
        F.expr(parse_text_field("get(fields, site_at)"))
        .try_cast("bigint")
        .alias("site_no")
    )
    quality = F.expr(parse_text_field("get(fields, quality_at)")).alias("quality")
    reading = F.expr(parse_numeric_field("get(fields, reading_at)"))
    return _select_observations(records, obs_date, reading, site, quality)


def _label_by_file_name(df: DataFrame) -> DataFrame:
    """Derive lowercase ``city`` and ``measure`` from the file name, dropping non-matching files."""
    name_sql = "lower(file_name)"
    suffixes = {measure: f"_{measure}.csv" for measure in WEATHER_MEASURES}
    cases = " ".join(
        f"WHEN endswith({name_sql}, '{suffix}') THEN '{m}'"
        for m, suffix in suffixes.items()
    )
    with_measure_df = with_pushdown_barrier(df, "measure", F.expr(f"CASE {cases} END"))
    city_sql = (
        f"left({name_sql}, length({name_sql}) - length(measure) - length('_.csv'))"
    )
    return with_pushdown_barrier(with_measure_df, "city", F.expr(city_sql)).filter(
        "city != ''"
    )


def _select_observations(
    df: DataFrame, obs_date: Column, reading: Column, *extra_cols: Column
) -> DataFrame:
    id_cols = ("file_name", "line_no", "city", "measure")
    return df.select(
        *id_cols, obs_date.alias("obs_date"), reading.alias("reading"), *extra_cols
    )
