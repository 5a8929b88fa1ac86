"""Intraday panel of settlement intervals, enriched with open outage counts and weather."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import day_of
from gridpanel.operators.intervals import merge_intervals
from gridpanel.operators.ordered import running_sum
from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.reshape import union_by_name
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.market.daily import INTERVAL_KEYS, select_valid_records
from gridpanel.plans.outages.cleaning import read_cleaned_outages
from gridpanel.plans.substations.matching import map_substations, read_stations
from gridpanel.plans.weather.daily import read_regional_weather
from gridpanel.schemas import DAY_KEYS, WEATHER_MEASURES
from gridpanel.sources.tables import read_table
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import Lookup, materialize

_FEEDS = {
    "dispatch_price": ["rrp"],
    "region_summary": ["totaldemand", "availablegeneration"],
}
# Maps each output count column to the ID column whose distinct values it counts.
_OPEN_COUNTS = {"open_bookings": "outageid", "open_substations": "substationid"}


def interval_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Combine each interval's mean price, demand and supply with daily weather and open outages.

    An outage is open over ``(start, end]``. Counts are running sums of +1 and -1 deltas at outage
    starts and ends, which avoids a range join with the intervals. Writes ``interval_panel``.
    """
    intervals, weather = run_concurrently(
        spark,
        partial(read_intervals, spark, data_dir, period, _FEEDS, list(_OPEN_COUNTS)),
        lambda: Lookup(read_regional_weather(spark, data_dir, period)),
    )
    measures = (name for names in _FEEDS.values() for name in names)
    joined = intervals.join(weather.join_side, list(DAY_KEYS), "left")
    panel = joined.select(*INTERVAL_KEYS, *measures, *WEATHER_MEASURES, *_OPEN_COUNTS)
    return OutputFolder(spark, output_dir).write("interval_panel", panel)


def read_intervals(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    feeds: Mapping[str, Sequence[str]],
    counts: Sequence[str],
) -> DataFrame:
    """Build the panel without weather, using only the requested measures and outage counts."""
    measures = [name for names in feeds.values() for name in names]
    tables = (
        select_valid_records(read_table(spark, data_dir, name), cols)
        for name, cols in feeds.items()
    )
    records = union_by_name(tables).filter(period.holds_time("settlementdate"))
    transitions = _read_outage_transitions(spark, data_dir, period, counts)
    timeline = materialize(
        union_by_name([records.withColumn("is_interval", F.lit(True)), transitions])
        .groupBy(*INTERVAL_KEYS)
        .agg(
            F.expr("bool_or(is_interval) AS is_interval"),
            *(F.avg(name).alias(name) for name in measures),
            *(F.zeroifnull(F.sum(name)).alias(f"{name}_step") for name in counts),
        )
        .withColumn("obs_date", day_of("settlementdate"))
    )
    deltas = timeline.withColumns({name: F.col(f"{name}_step") for name in counts})
    totals = running_sum(deltas, ["regionid"], "obs_date", "settlementdate", counts)
    # A delta takes effect only after its timestamp, so exclude the current row's delta.
    count_exprs = (f"{name} - {name}_step AS {name}" for name in counts)
    return totals.filter("is_interval").selectExpr(
        *INTERVAL_KEYS, "obs_date", *measures, *count_exprs
    )


def _read_outage_transitions(
    spark: SparkSession, data_dir: str, period: Period, counts: Sequence[str]
) -> DataFrame:
    """Return +1/-1 deltas at the start/end of each booking's or substation's merged outages."""
    period_end = f"TIMESTAMP_NTZ '{period.last}' + INTERVAL 1 DAY"
    outages = materialize(
        read_cleaned_outages(spark, data_dir, period)
        .filter("endtime > starttime")
        .groupBy("outageid", "substationid", "starttime")
        .agg(F.expr(f"least(max(endtime), {period_end}) AS endtime"))
    )
    mapping = Lookup(map_substations(outages, read_stations(spark, data_dir)))
    with_region = outages.join(mapping.join_side, "substationid")
    return union_by_name(
        merge_intervals(
            with_region, ["regionid", id_col], "starttime", "endtime"
        ).selectExpr(
            "regionid",
            f"stack(2, since, 1, until, -1) AS (settlementdate, {count_col})",
        )
        for count_col, id_col in _OPEN_COUNTS.items()
        if count_col in counts
    )
