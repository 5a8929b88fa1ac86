"""Features derived from the panel: calendar labels, rainfall bands, flags, lags and volatility.

Filter the panel to the study period first, as thresholds and lags depend on the input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.numbers import bin_number, is_above
from gridpanel.functions.times import month_label
from gridpanel.operators.series import (
    add_lags,
    holds_for_consecutive_rows,
    rolling_std,
    series_quantile,
)
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.study.panel import read_study_panel
from gridpanel.plans.weather.extremes import STUDY_THRESHOLDS, ExtremeWeatherThresholds
from gridpanel.schemas import DAY_KEYS, OUTAGE_MEASURES
from gridpanel.storage.outputs import OutputFolder

# Rainfall band edges in millimetres. The last band is bounded, so days above it have no band.
RAINFALL_EDGES = (0, 5, 10, 20, 30, 50, 75, 100, 150, 250)
RAINFALL_BANDS = (
    "0-5",
    "5-10",
    "10-20",
    "20-30",
    "30-50",
    "50-75",
    "75-100",
    "100-150",
    "150+",
)

FLAGS = ("outage_day", "heatwave_flag", "heavy_rain_flag", "extreme_weather")
RAIN_AND_HEAT = ("rainfall", "maxtemp")
WEATHER_LAGS = (1, 2, 3)
OUTAGE_LAGS = (1, 2)
LAGGED_WEATHER = tuple(
    f"{name}_lag{lag}" for name in RAIN_AND_HEAT for lag in WEATHER_LAGS
)
VOLATILITY_DAYS = 3


def extreme_weather_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    extremes: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
) -> DataFrame:
    """Write the full ``flagged_panel`` and return daily heatwave, heavy-rain and outage flags."""
    flagged = with_flags(read_study_panel(spark, data_dir, period), extremes)
    written_df = OutputFolder(spark, output_dir).write("flagged_panel", flagged)
    labels = ("month_no", "month_label", "rainfall_bin")
    return written_df.selectExpr(
        *DAY_KEYS, "maxtemp", "rainfall", *OUTAGE_MEASURES, *labels, *FLAGS
    )


def panel_lag_features(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return lagged rainfall, temperature and outage counts, plus rolling spot price volatility."""
    measures = (*RAIN_AND_HEAT, "outage_count", "rrp_x")
    panel = read_study_panel(spark, data_dir, period, measures)
    return with_volatility(with_outage_lags(with_weather_lags(panel))).drop(*measures)


def is_outage_day() -> Column:
    """Return a non-null boolean column that is true if any outage overlaps the day."""
    return is_above("outage_count", 0)


def rainfall_band_number() -> Column:
    """Return the 1-based index of the day's band in ``RAINFALL_BANDS``."""
    return bin_number("rainfall", RAINFALL_EDGES)


def with_flags(
    panel: DataFrame, extremes: ExtremeWeatherThresholds = STUDY_THRESHOLDS
) -> DataFrame:
    """Add the month, rainfall band and ``FLAGS`` columns. The flags are never null.

    A heatwave is flagged only from the day it reaches the minimum length, not retroactively. The
    heavy-rain threshold is a per-region rainfall quantile that includes dry days.
    """
    is_hot = is_above("maxtemp", extremes.hot_above_celsius)
    in_heatwave = holds_for_consecutive_rows(
        is_hot, "regionid", "obs_date", extremes.heatwave_days
    )
    heavy_rain_threshold = series_quantile(
        "rainfall", "regionid", extremes.heavy_rain_quantile
    )
    flagged = panel.withColumns(
        {
            "month_no": F.month("obs_date"),
            "month_label": month_label("obs_date"),
            "rainfall_bin": F.try_element_at(
                F.lit(list(RAINFALL_BANDS)), rainfall_band_number()
            ),
            "outage_day": is_outage_day(),
            "heatwave_flag": in_heatwave,
            "heavy_rain_flag": is_above("rainfall", heavy_rain_threshold),
        }
    )
    return flagged.withColumn(
        "extreme_weather", F.expr("heatwave_flag OR heavy_rain_flag")
    )


def with_weather_lags(panel: DataFrame) -> DataFrame:
    """Add the ``LAGGED_WEATHER`` columns."""
    column_prefixes = {name: name for name in RAIN_AND_HEAT}
    return add_lags(panel, "regionid", "obs_date", column_prefixes, WEATHER_LAGS)


def with_outage_lags(panel: DataFrame) -> DataFrame:
    """Add ``outage_lag1`` and ``outage_lag2``, the lagged outage counts per region."""
    return add_lags(
        panel, "regionid", "obs_date", {"outage_count": "outage"}, OUTAGE_LAGS
    )


def with_volatility(panel: DataFrame) -> DataFrame:
    """Add ``rrp_volatility``, the rolling standard deviation of the dispatch price.

    The window is row-based and partitioned by region.
    """
    volatility = rolling_std("rrp_x", "regionid", "obs_date", VOLATILITY_DAYS)
    return panel.withColumn("rrp_volatility", volatility)
