"""Enrich outages with regions and aggregate them by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpanel.operators.intervals import (
    daily_totals,
    aggregate_day_spans,
    expand_intervals,
)
from gridpanel.operators.parallel import run_concurrently
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import CLEANED_COLUMNS, read_cleaned_outages
from gridpanel.plans.substations.matching import map_substations, read_stations
from gridpanel.schemas import DAY_KEYS
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import Lookup, materialize


def enrich_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Add the matched station and region to each cleaned outage and write ``enriched_outages``."""
    outages = read_cleaned_outages(spark, data_dir, period)
    mapping = Lookup(map_substations(outages, read_stations(spark, data_dir)))
    return OutputFolder(spark, output_dir).write(
        "enriched_outages", with_regions(outages, mapping)
    )


def outage_days(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Explode each outage record into one row per calendar day, splitting its minutes evenly."""
    days = expand_intervals(
        read_cleaned_outages(spark, data_dir, period), "starttime", "endtime"
    )
    return days.select(
        "outageid",
        "substationid",
        "equipmentid",
        "obs_date",
        "day_count",
        "duration_minutes",
    )


def outages_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Aggregate outage row counts and minutes by day and region.

    Writes ``daily_outages``, sorted by date, and ``enriched_outages``.
    """
    output = OutputFolder(spark, output_dir)
    outages = read_cleaned_outages(spark, data_dir, period)
    spans, mapping = _build_spans_and_mapping(outages, data_dir)
    daily, _ = run_concurrently(
        spark,
        lambda: output.write(
            "daily_outages", region_days(spans, mapping.join_side), DAY_KEYS
        ),
        lambda: output.write("enriched_outages", with_regions(outages, mapping)),
    )
    return daily


def read_daily_outages(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Compute the ``outages_daily`` result in one scan of the history, without writing outputs."""
    spans, mapping = _build_spans_and_mapping(
        read_cleaned_outages(spark, data_dir, period), data_dir
    )
    return region_days(spans, mapping.join_side)


def aggregate_substation_spans(outages: DataFrame) -> DataFrame:
    """Pre-aggregate outages by substation and date span, materialized for matching and totals."""
    return materialize(
        aggregate_day_spans(outages, ["substationid"], "starttime", "endtime")
    )


def region_days(spans: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute ``outage_count`` and ``total_duration_minutes`` for each region-day with an outage.

    Counts equipment rows rather than bookings, regardless of status or version.
    """
    regional_spans = spans.join(
        mapping.select("substationid", "regionid"), "substationid"
    )
    return daily_totals(regional_spans, ["regionid"]).withColumnsRenamed(
        {"event_count": "outage_count", "minutes": "total_duration_minutes"}
    )


def with_regions(outages: DataFrame, mapping: Lookup) -> DataFrame:
    """Left join the matched station and region onto cleaned outages and drop ``outageid``."""
    output_columns = [name for name in CLEANED_COLUMNS if name != "outageid"]
    enriched = outages.join(mapping.join_side, "substationid", "left")
    return enriched.selectExpr(*output_columns, "matched_station_name", "regionid")


def _build_spans_and_mapping(
    outages: DataFrame, data_dir: str
) -> tuple[DataFrame, Lookup]:
    spark = outages.sparkSession
    spans, stations = run_concurrently(
        spark,
        lambda: aggregate_substation_spans(outages),
        lambda: read_stations(spark, data_dir),
    )
    return spans, Lookup(map_substations(spans, stations))
