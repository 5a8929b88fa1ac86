"""Event study of outages, prices and demand around the onset of extreme weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.reshape import unpivot_columns
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.study.features import RAIN_AND_HEAT, with_flags
from gridpanel.plans.study.panel import read_study_panel
from gridpanel.plans.weather.extremes import STUDY_THRESHOLDS, ExtremeWeatherThresholds
from gridpanel.schemas import DAY_KEYS, OUTAGE_MEASURES
from gridpanel.storage.scratch import materialize

EVENT_KINDS = ("heatwave", "heavy_rain")
EVENT_MEASURES = (*OUTAGE_MEASURES, "rrp_x", "totaldemand")


def weather_event_study(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    extremes: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
    days_around: int = 3,
) -> DataFrame:
    """Summarize each region's outages, price and demand around heatwave and heavy-rain onsets."""
    panel = read_study_panel(spark, data_dir, period, (*RAIN_AND_HEAT, *EVENT_MEASURES))
    return aggregate_event_windows(
        materialize(with_flags(panel, extremes)), days_around
    )


def aggregate_event_windows(flagged: DataFrame, days_around: int) -> DataFrame:
    """Compute each measure's mean value and mean baseline by calendar-day offset from an onset.

    An onset is the first day in a run of consecutive flagged days. A day's baseline is the regional
    mean over days without extreme weather in the same calendar month, across all years. ``n``
    counts the onsets with a non-null value and baseline; only those contribute to the two means.
    """
    stack_args = ", ".join(f"'{kind}', {kind}_flag" for kind in EVENT_KINDS)
    stack_expr = f"stack({len(EVENT_KINDS)}, {stack_args}) AS (event_kind, is_set)"
    prev_date_expr = (
        "lag(obs_date) OVER (PARTITION BY regionid, event_kind ORDER BY obs_date)"
    )
    event_windows_df = (
        flagged.selectExpr(*DAY_KEYS, stack_expr)
        .filter("is_set")
        .withColumn("continues", F.expr(f"{prev_date_expr} <=> obs_date - 1"))
        .filter("NOT continues")
        .withColumn(
            "day_offset", F.explode(F.sequence(F.lit(-days_around), F.lit(days_around)))
        )
        .withColumn("obs_date", F.date_add("obs_date", "day_offset"))
        .withColumn("measure", F.explode(F.lit(list(EVENT_MEASURES))))
    )
    baseline_expr = "avg(IF(extreme_weather, NULL, value)) OVER (PARTITION BY regionid, month_no, measure)"
    long_df = unpivot_columns(
        flagged, [*DAY_KEYS, "month_no", "extreme_weather"], EVENT_MEASURES
    )
    comparable_df = long_df.withColumn("baseline", F.expr(baseline_expr)).dropna(
        subset=["value", "baseline"]
    )
    return (
        event_windows_df.join(comparable_df, [*DAY_KEYS, "measure"], "left")
        .groupBy("regionid", "event_kind", "day_offset", "measure")
        .agg(
            F.expr("count(*) AS onset_count"),
            F.expr("count(value) AS n"),
            F.expr("avg(value) AS mean_value"),
            F.expr("avg(baseline) AS mean_baseline"),
        )
    )
