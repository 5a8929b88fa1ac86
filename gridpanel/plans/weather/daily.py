"""Aligned, gap-filled daily weather per city and per market region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.series import interpolate_linear
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.weather.quality import rejected_cities
from gridpanel.schemas import WEATHER_MEASURES
from gridpanel.sources.tables import read_table
from gridpanel.sources.weather_files import read_observations
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import materialize


def weather_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return each city's gap-filled daily weather with its market region, if any.

    Writes ``city_weather`` partitioned by city, ``regional_weather`` and ``dropped_cities``.
    """
    out = OutputFolder(spark, output_dir)
    observations = read_observations(spark, data_dir)
    regions = read_table(spark, data_dir, "market_regions")
    weather = materialize(with_region(city_weather(observations, period), regions))
    run_concurrently(
        spark,
        lambda: out.write_per_value("city_weather", weather, "series", F.col("city")),
        lambda: out.write("regional_weather", weather.filter("regionid IS NOT NULL")),
        lambda: out.report("dropped_cities", rejected_cities(observations)),
    )
    return weather


def city_weather(observations: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return one row per city and date with records for all three measures, interpolating nulls.

    Duplicates resolve to the last record by file name and line number. A single invalid date, even
    outside the period, drops the whole city, since its files may then be misaligned.
    """
    latest_sql = "max(struct(file_name, line_no, reading))"
    daily = (
        observations.filter(period.holds_date("obs_date") | F.expr("obs_date IS NULL"))
        .groupBy("city", "obs_date")
        .agg(
            *(
                F.expr(f"{latest_sql} FILTER (WHERE measure = '{m}') AS {m}")
                for m in WEATHER_MEASURES
            )
        )
    )
    all_dates_valid = F.expr("bool_and(obs_date IS NOT NULL)").over(
        Window.partitionBy("city")
    )
    aligned = (
        daily.withColumn("is_sound", all_dates_valid)
        .filter(
            " AND ".join(["is_sound", *(f"{m} IS NOT NULL" for m in WEATHER_MEASURES)])
        )
        .selectExpr(
            "city", "obs_date", *(f"{m}.reading AS {m}" for m in WEATHER_MEASURES)
        )
    )
    return interpolate_linear(aligned, "city", "obs_date", WEATHER_MEASURES)


def regional_weather(
    observations: DataFrame, regions: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return gap-filled weather by date and region, dropping unmapped cities before any shuffle."""
    regional_observations = observations.join(regions, "city", "left_semi")
    return with_region(city_weather(regional_observations, period), regions).drop(
        "city"
    )


def read_regional_weather(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    """Run ``regional_weather`` on the tables in ``data_dir``."""
    regions = read_table(spark, data_dir, "market_regions")
    return regional_weather(read_observations(spark, data_dir), regions, period)


def with_region(weather: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each city's ``regionid``: null if unmapped, or the lowest if it maps to several."""
    city_regions = regions.groupBy("city").agg(F.expr("min(regionid) AS regionid"))
    joined = weather.join(city_regions, "city", "left")
    return joined.selectExpr("city", "obs_date", "regionid", *WEATHER_MEASURES)
