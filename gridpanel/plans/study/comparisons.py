"""Cohort comparisons of days grouped by extreme weather, outage occurrence or outage severity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.numbers import is_above
from gridpanel.operators.quantiles import BOX_COLUMNS, box_summary, exact_quantiles
from gridpanel.operators.reshape import unpivot_columns
from gridpanel.operators.statistics import welch_ttest
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.study.features import (
    RAIN_AND_HEAT,
    is_outage_day,
    with_flags,
    with_volatility,
)
from gridpanel.plans.study.panel import read_study_panel
from gridpanel.schemas import OUTAGE_MEASURES
from gridpanel.storage.scratch import materialize

SEVERITY_QUANTILE = 0.75

# The study's box plots, as (grouping flag, measure) pairs.
BOX_PLOTS = (
    ("extreme_weather", "outage_count"),
    ("extreme_weather", "total_duration_minutes"),
    ("outage_day", "rrp_x"),
    ("outage_day", "rrp_volatility"),
    ("outage_day", "totaldemand"),
    ("high_duration_day", "rrp_x"),
)


def extreme_weather_ttest(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Test whether outage counts and durations differ between extreme-weather and normal days."""
    return run_outage_ttests(_read_flagged_outages(spark, data_dir, period))


def extreme_weather_boxes(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return box plot statistics of outage count and duration on extreme vs. normal days."""
    return compute_outage_box_stats(_read_flagged_outages(spark, data_dir, period))


def price_by_outage_day(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return box plot statistics of daily spot prices on days with and without outages."""
    panel = read_study_panel(
        spark, data_dir, period, ["outage_count", "rrp_x"], all_rows=False
    )
    return compute_price_box_stats(panel)


def volatility_by_outage_day(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return box plot statistics of three-day spot price volatility on outage vs. other days."""
    return compute_volatility_box_stats(
        read_study_panel(spark, data_dir, period, ["outage_count", "rrp_x"])
    )


def demand_by_outage_day(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return summary statistics of daily demand on days with and without outages."""
    measures = ["outage_count", "totaldemand"]
    return compute_demand_box_stats(
        read_study_panel(spark, data_dir, period, measures, all_rows=False)
    )


def price_by_outage_severity(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return box plot statistics of daily spot prices on high-outage-duration vs. other days."""
    measures = ["total_duration_minutes", "rrp_x"]
    panel = materialize(
        read_study_panel(spark, data_dir, period, measures, all_rows=False)
    )
    return compute_severity_box_stats(panel)


def compute_outage_box_stats(flagged: DataFrame) -> DataFrame:
    """Compute box plot statistics of both outage measures by ``extreme_weather``."""
    long_df = unpivot_columns(flagged, ["extreme_weather"], OUTAGE_MEASURES)
    return _compute_box_stats(long_df, ["measure", "extreme_weather"], "value")


def compute_price_box_stats(panel: DataFrame) -> DataFrame:
    """Compute box plot statistics of the dispatch price by ``outage_day``."""
    return _compute_box_stats(
        panel.withColumn("outage_day", is_outage_day()), ["outage_day"], "rrp_x"
    )


def compute_volatility_box_stats(panel: DataFrame) -> DataFrame:
    """Compute box plot statistics of dispatch price volatility by ``outage_day``."""
    features_df = with_volatility(panel).withColumn("outage_day", is_outage_day())
    return _compute_box_stats(features_df, ["outage_day"], "rrp_volatility")


def compute_demand_box_stats(panel: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and box plot statistics of demand by ``outage_day``."""
    features_df = panel.withColumn("outage_day", is_outage_day())
    return box_summary(features_df, ["outage_day"], "totaldemand")


def compute_severity_box_stats(panel: DataFrame) -> DataFrame:
    """Compute a materialized panel's dispatch price box statistics by ``high_duration_day``."""
    threshold = compute_severity_threshold(panel)
    stats_df = _compute_box_stats(
        _with_severity(panel, threshold), ["high_duration_day"], "rrp_x"
    )
    threshold_column = F.lit(threshold).cast("double").alias("threshold_minutes")
    return stats_df.select("high_duration_day", threshold_column, *BOX_COLUMNS)


def run_outage_ttests(flagged: DataFrame) -> DataFrame:
    """Run Welch's t-test (normal minus extreme days) for each outage measure."""
    return welch_ttest(
        flagged, "extreme_weather", OUTAGE_MEASURES, ("normal", "extreme")
    )


def compute_severity_threshold(
    panel: DataFrame, quantile: float = SEVERITY_QUANTILE
) -> float | None:
    """Return the outage minutes above which a day is severe, or ``None`` if no day has outages."""
    durations_df = unpivot_columns(panel, [], ["total_duration_minutes"])
    row = exact_quantiles(
        durations_df, ["measure"], "value", {"threshold": quantile}
    ).first()
    return None if row is None else row.threshold


def compute_all_box_stats(flagged: DataFrame) -> DataFrame:
    """Compute statistics for all ``BOX_PLOTS`` in one pass over a materialized, flagged panel."""
    features_df = with_volatility(
        _with_severity(flagged, compute_severity_threshold(flagged))
    )
    stack_args = ", ".join(
        f"'{flag}', '{measure}', {flag}, double({measure})"
        for flag, measure in BOX_PLOTS
    )
    long_df = features_df.selectExpr(
        f"stack({len(BOX_PLOTS)}, {stack_args}) AS (flag, measure, is_set, value)"
    )
    return box_summary(long_df, ["flag", "measure", "is_set"], "value")


def _read_flagged_outages(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return with_flags(
        read_study_panel(spark, data_dir, period, (*RAIN_AND_HEAT, *OUTAGE_MEASURES))
    )


def _with_severity(panel: DataFrame, threshold: float | None) -> DataFrame:
    is_severe = is_above("total_duration_minutes", F.lit(threshold))
    return panel.withColumn("high_duration_day", is_severe)


def _compute_box_stats(
    df: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    return box_summary(df, group_keys, value_column).selectExpr(
        *group_keys, *BOX_COLUMNS
    )
