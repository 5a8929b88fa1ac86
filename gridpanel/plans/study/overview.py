"""Panel summaries: column profiles, missing values, and daily and monthly trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import month_label
from gridpanel.operators.quantiles import profile_numeric_columns
from gridpanel.operators.reshape import pivot_sum, unpivot_columns, union_by_name
from gridpanel.operators.statistics import summarize_nulls, profile_text_column
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.study.panel import PANEL_MEASURES, read_study_panel
from gridpanel.schemas import DAY_KEYS, OUTAGE_MEASURES
from gridpanel.storage.scratch import materialize

MATRIX_REGIONS = ("KOR1", "NVL1", "SO1", "TEM1", "WYR1")


def panel_profile(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return summary statistics for every column of the panel."""
    return profile_columns(materialize(read_study_panel(spark, data_dir, period)))


def panel_missingness(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the null count and null rate per measure, region and month."""
    return summarize_panel_nulls(read_study_panel(spark, data_dir, period))


def daily_outage_matrix(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    regions: Sequence[str] = MATRIX_REGIONS,
) -> DataFrame:
    """Return daily outage counts and minutes, pivoted to one column per region.

    A value is 0 on a day without outages, and null if the panel has no row for the date and region.
    """
    return pivot_outages_by_region(
        read_study_panel(spark, data_dir, period, OUTAGE_MEASURES), regions
    )


def monthly_region_trends(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each region's monthly outage total, mean spot price and mean demand."""
    measures = ["outage_count", "rrp_x", "totaldemand"]
    return monthly_trends(read_study_panel(spark, data_dir, period, measures))


def profile_columns(panel: DataFrame) -> DataFrame:
    """Profile a materialized panel. Dates are in epoch days and have a null standard deviation."""
    numeric_df = panel.withColumn("obs_date", F.unix_date("obs_date"))
    stats_df = profile_numeric_columns(numeric_df, ["obs_date", *PANEL_MEASURES]).drop(
        "missing_count"
    )
    stats_df = stats_df.withColumn(
        "std", F.expr("IF(column_name = 'obs_date', NULL, std)")
    )
    return union_by_name([stats_df, profile_text_column(panel, "regionid")])


def summarize_panel_nulls(panel: DataFrame) -> DataFrame:
    """Summarize null values in the panel by measure, region and month."""
    labelled_df = panel.withColumn("month_label", month_label("obs_date"))
    return summarize_nulls(labelled_df, ["regionid", "month_label"], PANEL_MEASURES)


def pivot_outages_by_region(
    panel: DataFrame, regions: Sequence[str] = MATRIX_REGIONS
) -> DataFrame:
    """Pivot both outage measures to one row per measure and date, and one column per region."""
    long_df = unpivot_columns(panel, DAY_KEYS, OUTAGE_MEASURES)
    region_columns = {region: region.lower() for region in regions}
    return pivot_sum(
        long_df, ["measure", "obs_date"], "regionid", "value", region_columns
    )


def monthly_trends(panel: DataFrame) -> DataFrame:
    """Aggregate by month and region, weighting each day equally regardless of interval count."""
    return panel.groupBy(month_label("obs_date").alias("month_label"), "regionid").agg(
        F.expr("coalesce(sum(outage_count), 0) AS outage_count"),
        F.expr("avg(rrp_x) AS mean_rrp"),
        F.expr("avg(totaldemand) AS mean_demand"),
    )
