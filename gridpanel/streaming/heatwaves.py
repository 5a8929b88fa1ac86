"""Heatwave alerts from temperature readings that may arrive out of order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpanel.functions.numbers import is_above
from gridpanel.functions.times import month_index
from gridpanel.plans.weather.extremes import STUDY_THRESHOLDS, ExtremeWeatherThresholds
from gridpanel.schemas import TABLES
from gridpanel.sources.weather_files import to_observations
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import resolve_output_location
from gridpanel.storage.scratch import materialize
from gridpanel.storage.stored_table import StoredTable
from gridpanel.streaming.inbox import AVAILABLE_NOW_TRIGGER, replay_table, start_stream

_CITY_DAY_SCHEMA = "city string, obs_date date"
_SHORTEST_MONTH_DAYS = 28


def stream_heatwave_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
) -> DataFrame:
    """Stream the weather readings added since the last run and return all alerts so far."""
    folder = resolve_output_location(spark, output_dir)
    columns = list(TABLES["weather_readings"])
    stream = replay_table(
        data_dir, "weather_readings", columns, folder / "inbox", F.col("obs_month")
    )
    start_heatwave_stream(stream, folder, thresholds).awaitTermination()
    return get_alerts_table(folder).read()


def start_heatwave_stream(
    readings: DataFrame,
    folder: Location,
    thresholds: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that stores an alert per city and day ending a window of consecutive hot days.

    Hot days are partitioned by month, and a batch reads only its own and the neighbouring months.
    Regardless of arrival order, exactly one batch completes a window and raises its alert.
    """
    window_days = thresholds.heatwave_days
    margin_months = window_days // _SHORTEST_MONTH_DAYS + 1
    hot_days_table = StoredTable(
        folder / "hot_days", _CITY_DAY_SCHEMA, month_index("obs_date")
    )
    alerts_table = get_alerts_table(folder)

    def explode_window_ends(hot_days: DataFrame) -> DataFrame:
        end_dates_sql = (
            f"explode(sequence(obs_date, obs_date + {window_days - 1:d})) AS obs_date"
        )
        return hot_days.selectExpr("city", end_dates_sql)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        incoming = materialize(batch_df.distinct())
        hot_days_table.append(
            batch_id,
            incoming.subtract(hot_days_table.read(hot_days_table.parts_of(incoming))),
        )
        partitions = {
            month + offset
            for month in hot_days_table.last_parts
            for offset in range(-margin_months, margin_months + 1)
        }
        window_counts = (
            explode_window_ends(hot_days_table.read(partitions))
            .groupBy("city", "obs_date")
            .count()
        )
        full_windows = window_counts.filter(F.col("count") == window_days).drop("count")
        alerts_table.append(
            batch_id,
            full_windows.intersect(
                explode_window_ends(hot_days_table.read_last_delivery())
            ),
        )

    hot_readings = (
        to_observations(readings)
        .filter(F.expr("measure = 'maxtemp' AND obs_date IS NOT NULL"))
        .filter(is_above("reading", thresholds.hot_above_celsius))
    )
    return start_stream(
        hot_readings.select("city", "obs_date"), folder, process_batch, trigger
    )


def get_alerts_table(folder: Location) -> StoredTable:
    """Return the table of heatwave alerts raised so far."""
    return StoredTable(folder / "heatwave_alerts", _CITY_DAY_SCHEMA)
