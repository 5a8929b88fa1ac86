"""Compare the planned outage times used by the study with the actual times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import minutes_between, month_label, seconds_between
from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.quantiles import exact_quantiles
from gridpanel.operators.reshape import unpivot_columns
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import cleaned_outages
from gridpanel.plans.substations.matching import map_substations, read_stations
from gridpanel.sources.tables import read_table
from gridpanel.storage.scratch import Lookup, materialize

_RECORD_KEYS = ("outageid", "substationid", "equipmenttype", "equipmentid", "starttime")
_EXTRA_TIME_COLUMNS = ("lastchanged", "actual_endtime", "actual_starttime")
_KEYS = ["regionid", "month_label"]


def outage_plan_vs_actual(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute planned and actual outage minutes and delay quantiles by region and start month.

    Equipment records are deduplicated to their latest version. A record is compared only if its
    planned and actual times are non-null and not reversed. Quantiles are exact, in minutes.
    """
    versions = cleaned_outages(
        read_table(spark, data_dir, "outage_detail"), period, _EXTRA_TIME_COLUMNS
    )
    timestamps = F.struct(*_EXTRA_TIME_COLUMNS, "endtime")
    latest = versions.groupBy(*_RECORD_KEYS).agg(F.max(timestamps).alias("times"))
    records, stations = run_concurrently(
        spark,
        lambda: materialize(latest.select("substationid", "starttime", "times.*")),
        lambda: read_stations(spark, data_dir),
    )
    enriched = records.join(
        Lookup(map_substations(records, stations)).join_side, "substationid"
    )
    return compare_planned_and_actual(
        enriched.withColumn("month_label", month_label(F.expr("date(starttime)")))
    )


def compare_planned_and_actual(records: DataFrame) -> DataFrame:
    """Aggregate durations and delays by region and month from planned and actual timestamps."""
    is_comparable = F.expr(
        "endtime >= starttime AND actual_endtime >= actual_starttime"
    )

    def sum_minutes(start_column: str, end_column: str) -> Column:
        return (
            F.zeroifnull(
                F.sum(F.when(is_comparable, seconds_between(start_column, end_column)))
            )
            / 60
        )

    totals = records.groupBy(*_KEYS).agg(
        F.count("*").alias("record_count"),
        F.count_if(is_comparable).alias("compared_count"),
        sum_minutes("starttime", "endtime").alias("planned_minutes"),
        sum_minutes("actual_starttime", "actual_endtime").alias("actual_minutes"),
    )
    delays = {
        "start_delay": minutes_between("starttime", "actual_starttime"),
        "overrun": minutes_between("endtime", "actual_endtime"),
    }
    unpivoted = unpivot_columns(
        records.filter(is_comparable).withColumns(delays), _KEYS, list(delays)
    )
    quantiles = exact_quantiles(
        unpivoted, [*_KEYS, "measure"], "value", {"median": 0.5, "p90": 0.9}
    )
    metrics = (("median", "start_delay"), ("median", "overrun"), ("p90", "overrun"))
    pivot_exprs = (
        f"max({q}) FILTER (WHERE measure = '{name}') AS {q}_{name}"
        for q, name in metrics
    )
    return totals.join(
        quantiles.groupBy(*_KEYS).agg(*map(F.expr, pivot_exprs)), _KEYS, "left"
    )
