"""Detect heatwaves and heavy rain for each city."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.numbers import is_above
from gridpanel.operators.series import series_quantile, find_streaks
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.weather.daily import city_weather
from gridpanel.sources.weather_files import read_observations


@dataclass(frozen=True)
class ExtremeWeatherThresholds:
    """Thresholds that define heatwaves and heavy rain."""

    hot_above_celsius: float = 35.0
    heatwave_days: int = 3
    heavy_rain_quantile: float = 0.9


STUDY_THRESHOLDS = ExtremeWeatherThresholds()


def city_heatwave_spells(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    extremes: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
) -> DataFrame:
    """Return the start date, end date, length and peak temperature of each city's heatwaves."""
    weather = city_weather(read_observations(spark, data_dir), period)
    is_hot = is_above("maxtemp", extremes.hot_above_celsius)
    streaks = find_streaks(weather, is_hot, "city", "obs_date", "maxtemp")
    return streaks.filter(F.col("row_count") >= extremes.heatwave_days).selectExpr(
        "city",
        "first AS first_date",
        "last AS last_date",
        "row_count AS day_count",
        "peak AS peak_maxtemp",
    )


def city_heavy_rain_days(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    extremes: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
) -> DataFrame:
    """Count the days above each city's heavy-rain threshold and sum their rainfall, by year."""
    weather = city_weather(read_observations(spark, data_dir), period)
    threshold = series_quantile("rainfall", "city", extremes.heavy_rain_quantile)
    return (
        weather.filter("rainfall IS NOT NULL")
        .withColumns({"obs_year": F.year("obs_date"), "threshold_mm": threshold})
        .groupBy("city", "obs_year", "threshold_mm")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("count_if(rainfall > threshold_mm) AS heavy_day_count"),
            F.expr("sum(IF(rainfall > threshold_mm, rainfall, 0)) AS heavy_rain_mm"),
        )
    )
