"""Data quality checks for weather files, and gap detection for their time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.schemas import WEATHER_MEASURES
from gridpanel.sources.weather_files import read_observations
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import materialize

_MEASURE_COUNT_SQL = " + ".join(
    f"int(bool_or(measure = '{name}'))" for name in WEATHER_MEASURES
)
_VERDICT_SQL = f"""CASE
    WHEN {_MEASURE_COUNT_SQL} < {len(WEATHER_MEASURES)} THEN 'missing_measure'
    WHEN bool_or(obs_date IS NULL) THEN 'bad_date'
    ELSE 'accepted'
END AS verdict"""
_REJECTED_FILTER = "verdict != 'accepted'"


def validate_weather_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each city's weather files and return its ``verdict`` and data quality counts.

    Cities with a ``missing_measure`` or a ``bad_date`` are written to ``rejected_cities``.
    """
    results = materialize(
        validate_city_observations(read_observations(spark, data_dir))
    )
    OutputFolder(spark, output_dir).report(
        "rejected_cities", results.filter(_REJECTED_FILTER)
    )
    return results


def validate_city_observations(observations: DataFrame) -> DataFrame:
    """Validate each city over all dates, counting invalid dates, null readings and duplicates."""
    daily_counts = observations.groupBy("city", "measure", "obs_date").agg(
        F.expr("count(*) AS lines"), F.expr("count_if(reading IS NULL) AS missing")
    )
    return daily_counts.groupBy("city").agg(
        F.expr(_VERDICT_SQL),
        F.expr(f"{_MEASURE_COUNT_SQL} AS measure_count"),
        F.expr("sum(lines) AS row_count"),
        F.expr("sum(IF(obs_date IS NULL, lines, 0)) AS bad_date_count"),
        F.expr("sum(missing) AS missing_count"),
        F.expr("sum(IF(obs_date IS NULL, 0, lines - 1)) AS repeated_count"),
    )


def rejected_cities(observations: DataFrame) -> DataFrame:
    """Return ``(city, verdict)`` for the cities excluded from the daily weather output."""
    return (
        observations.groupBy("city").agg(F.expr(_VERDICT_SQL)).filter(_REJECTED_FILTER)
    )


def weather_gap_report(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the date gaps between consecutive non-null readings, per city and measure.

    ``absent_count`` is the number of days in a gap with no record, as opposed to a null reading.
    """
    window = Window.partitionBy("city", "measure").orderBy("obs_date")
    observed_days = (
        read_observations(spark, data_dir)
        .filter(period.holds_date("obs_date"))
        .groupBy("city", "measure", "obs_date")
        .agg(F.expr("count(reading) AS readings"))
        .withColumn("place", F.row_number().over(window))
        .filter("readings > 0")
    )
    gap_days_sql = "datediff(obs_date, date_before) - 1L"
    return (
        observed_days.withColumns(
            {
                "date_before": F.lag("obs_date").over(window),
                "place_before": F.lag("place").over(window),
            }
        )
        .filter(f"{gap_days_sql} > 0")
        .selectExpr(
            "city",
            "measure",
            "date_before + 1 AS first_date",
            "obs_date - 1 AS last_date",
            f"{gap_days_sql} AS day_count",
            f"{gap_days_sql} - (place - place_before - 1) AS absent_count",
        )
    )
