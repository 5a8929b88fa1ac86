"""Correlations between weather and outages, and between outages and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import season_of
from gridpanel.operators.reshape import create_literal_df
from gridpanel.operators.statistics import correlation_matrix, pair_count, pearson
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.study.features import (
    LAGGED_WEATHER,
    OUTAGE_LAGS,
    RAIN_AND_HEAT,
    RAINFALL_BANDS,
    rainfall_band_number,
    with_outage_lags,
    with_weather_lags,
)
from gridpanel.plans.study.panel import read_study_panel
from gridpanel.schemas import DAY_KEYS, OUTAGE_MEASURES, WEATHER_MEASURES

_WEATHER_AND_OUTAGES = (*WEATHER_MEASURES, *OUTAGE_MEASURES)
_RAIN_AND_OUTAGES = ("rainfall", "outage_count")
_SEASONS = ("summer", "winter")


def weather_outage_correlation(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the correlation matrix of daily weather and outage measures across all regions."""
    panel = read_study_panel(
        spark, data_dir, period, _WEATHER_AND_OUTAGES, all_rows=False
    )
    return compute_weather_correlations(panel)


def seasonal_correlation(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return separate summer and winter correlation matrices of weather and outage measures."""
    panel = read_study_panel(
        spark, data_dir, period, _WEATHER_AND_OUTAGES, all_rows=False
    )
    return correlations_by_season(panel)


def lagged_weather_correlation(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Correlate outages with rainfall and maximum temperature lagged by one to three days."""
    panel = read_study_panel(
        spark, data_dir, period, (*RAIN_AND_HEAT, *OUTAGE_MEASURES)
    )
    return compute_lagged_weather_correlations(panel)


def outage_price_lag_correlation(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Correlate each region's spot price with its outage count lagged by one and two days."""
    panel = read_study_panel(spark, data_dir, period, ["outage_count", "rrp_x"])
    return compute_lagged_outage_correlations(panel)


def rainfall_outage_points(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return a scatter plot point for each date and region with non-null rainfall and outages."""
    panel = read_study_panel(spark, data_dir, period, _RAIN_AND_OUTAGES, all_rows=False)
    return select_rainfall_points(panel)


def rainfall_bin_outages(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the mean daily outage count for each rainfall band."""
    panel = read_study_panel(spark, data_dir, period, _RAIN_AND_OUTAGES, all_rows=False)
    return aggregate_outages_by_rainfall(panel)


def compute_weather_correlations(panel: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the three weather and two outage measures."""
    return correlation_matrix(panel, _WEATHER_AND_OUTAGES)


def correlations_by_season(panel: DataFrame) -> DataFrame:
    """Compute weather-outage correlations for summer and winter, even if a season has no rows."""
    seasons_df = create_literal_df(panel.sparkSession, zip(_SEASONS), "season string")
    labelled_df = panel.withColumn("season", season_of("obs_date"))
    in_season_df = labelled_df.filter(F.col("season").isin(*_SEASONS))
    return correlation_matrix(
        in_season_df, _WEATHER_AND_OUTAGES, ["season"], seasons_df
    )


def compute_lagged_weather_correlations(panel: DataFrame) -> DataFrame:
    """Compute the pooled correlation matrix of outage measures and per-region weather lags."""
    return correlation_matrix(
        with_weather_lags(panel), (*LAGGED_WEATHER, *OUTAGE_MEASURES)
    )


def compute_lagged_outage_correlations(panel: DataFrame) -> DataFrame:
    """Return ``(regionid, lag_rows, n, r)`` for the dispatch price vs. each lagged outage count."""
    stack_args = ", ".join(f"{lag}, outage_lag{lag}" for lag in OUTAGE_LAGS)
    return (
        with_outage_lags(panel)
        .selectExpr(
            "regionid",
            "rrp_x",
            f"stack({len(OUTAGE_LAGS)}, {stack_args}) AS (lag_rows, earlier)",
        )
        .groupBy("regionid", "lag_rows")
        .agg(
            pair_count("earlier", "rrp_x").alias("n"),
            pearson("earlier", "rrp_x").alias("r"),
        )
    )


def select_rainfall_points(panel: DataFrame) -> DataFrame:
    """Select rainfall and outage count from rows where both are non-null."""
    return panel.select(*DAY_KEYS, *_RAIN_AND_OUTAGES).dropna()


def aggregate_outages_by_rainfall(panel: DataFrame) -> DataFrame:
    """Aggregate by rainfall band, keeping empty bands. The mean excludes days without outages."""
    band_rows = enumerate(RAINFALL_BANDS, start=1)
    bands_df = create_literal_df(
        panel.sparkSession, band_rows, "bin_no int, rainfall_bin string"
    )
    stats_df = panel.groupBy(rainfall_band_number().alias("bin_no")).agg(
        F.expr("count(*) AS days"),
        F.expr("count(outage_count) AS outage_days"),
        F.expr("avg(outage_count) AS mean_outage_count"),
    )
    return bands_df.join(stats_df, "bin_no", "left").selectExpr(
        *bands_df.columns,
        "coalesce(days, 0) AS day_count",
        "coalesce(outage_days, 0) AS outage_day_count",
        "mean_outage_count",
    )
