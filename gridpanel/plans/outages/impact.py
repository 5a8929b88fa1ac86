"""Relate individual outages and substations to regional prices and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.times import day_of
from gridpanel.operators.intervals import summarize_within
from gridpanel.operators.parallel import run_concurrently
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import read_cleaned_outages
from gridpanel.plans.substations.matching import map_substations, read_stations
from gridpanel.plans.weather.daily import read_regional_weather
from gridpanel.schemas import DAY_KEYS
from gridpanel.sources.tables import read_table
from gridpanel.storage.scratch import Lookup, materialize

_WEATHER = ("rainfall", "maxtemp")


def price_during_outages(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the count and mean of the regional spot prices settled during each outage."""
    valid_outages = read_cleaned_outages(spark, data_dir, period).filter(
        "endtime > starttime"
    )
    distinct_outages = valid_outages.select(
        "outageid", "substationid", "starttime", "endtime"
    ).distinct()
    outages, stations = run_concurrently(
        spark,
        lambda: materialize(distinct_outages),
        lambda: read_stations(spark, data_dir),
    )
    mapping = Lookup(map_substations(outages, stations))
    intervals = materialize(
        outages.join(mapping.join_side, "substationid", "left")
        .select("outageid", "regionid", "starttime", "endtime")
        .distinct()
    )
    prices = read_table(spark, data_dir, "dispatch_price")
    price_stats = summarize_within(
        intervals, prices, "regionid", "starttime", "endtime", "settlementdate", "rrp"
    )
    return price_stats.withColumnsRenamed(
        {"value_count": "price_count", "value_mean": "mean_rrp"}
    )


def substation_weather_sensitivity(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Correlate each substation's daily booking starts with regional rainfall and temperature.

    Days without starts count as zeros but need no rows: the weather is mean-centred by region,
    so those days contribute nothing to the substation's sums.
    """
    daily_starts = (
        read_cleaned_outages(spark, data_dir, period)
        .groupBy("substationid", day_of("starttime").alias("obs_date"))
        .agg(F.expr("count(DISTINCT outageid) AS starts"))
    )
    stations, daily_starts, weather = run_concurrently(
        spark,
        lambda: read_stations(spark, data_dir),
        lambda: materialize(daily_starts),
        lambda: materialize(
            _mean_center_weather(read_regional_weather(spark, data_dir, period))
        ),
    )
    weather_stats = weather.groupBy("regionid").agg(
        F.expr("count(*) AS day_count"),
        *(
            F.expr(f"IF(min({w}) < max({w}), sum({w} * {w}), NULL) AS {w}_squares")
            for w in _WEATHER
        ),
    )
    mapping = Lookup(
        map_substations(daily_starts, stations).select("substationid", "regionid")
    )
    substation_sums = (
        daily_starts.join(mapping.join_side, "substationid")
        .join(weather, list(DAY_KEYS), "left")
        .withColumn(
            "starts", F.expr("CAST(IF(rainfall IS NULL, 0, starts) AS DECIMAL(18, 0))")
        )
        .groupBy("substationid", "regionid")
        .agg(
            F.expr("sum(starts) AS total"),
            F.expr("sum(starts * starts) AS squares"),
            *(F.expr(f"sum(starts * {w}) AS with_{w}") for w in _WEATHER),
        )
    )
    sum_squared_deviations = "double(day_count * squares - total * total) / day_count"
    return substation_sums.join(weather_stats, "regionid", "left").selectExpr(
        "substationid",
        "regionid",
        "coalesce(day_count, 0) AS day_count",
        "bigint(total) AS start_count",
        *(
            f"try_divide(with_{w}, sqrt({sum_squared_deviations} * {w}_squares)) AS r_{w}"
            for w in _WEATHER
        ),
    )


def _mean_center_weather(weather: DataFrame) -> DataFrame:
    region_window = Window.partitionBy("regionid")
    deviations = (
        (F.col(name) - F.avg(name).over(region_window)).alias(name) for name in _WEATHER
    )
    return weather.dropna(subset=list(_WEATHER)).select(*DAY_KEYS, *deviations)
