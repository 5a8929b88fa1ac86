"""Outage activity metrics by status, substation and booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import month_label, seconds_between
from gridpanel.operators.graph import follow_chains
from gridpanel.operators.intervals import daily_coverage, peak_overlap
from gridpanel.operators.quantiles import QUARTILES, box_summary
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import read_cleaned_outages
from gridpanel.sources.landing import read_lines
from gridpanel.sources.outage_reports import parse_status_codes
from gridpanel.sources.tables import read_table
from gridpanel.storage.scratch import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8 percent.
SKETCH_BITS = 14


def outage_status_summary(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Aggregate rows, bookings and minutes by start year and status to quantify cancellations."""
    descriptions = (
        parse_status_codes(read_lines(spark, data_dir))
        .groupBy("outagestatuscode")
        .agg(F.expr("min(status_description) AS status_description"))
    )
    totals = (
        read_cleaned_outages(spark, data_dir, period)
        .withColumn("seconds", seconds_between("starttime", "endtime"))
        .groupBy(F.expr("year(starttime) AS start_year"), "outagestatuscode")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT outageid) AS booking_count"),
            F.expr("sum(greatest(seconds, 0)) / 60 AS total_minutes"),
        )
    )
    return totals.join(descriptions, "outagestatuscode", "left").select(
        "start_year", "outagestatuscode", "status_description", *totals.columns[2:]
    )


def outage_duration_boxes(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute box plot statistics of outage duration per substation, in minutes.

    Uses whole seconds internally so that a duration exactly on an outlier fence is not
    misclassified by rounding.
    """
    durations = read_cleaned_outages(spark, data_dir, period).select(
        "substationid", seconds_between("starttime", "endtime").alias("seconds")
    )
    box_stats = box_summary(
        durations.filter("seconds > 0"), ["substationid"], "seconds"
    )
    minute_exprs = (
        f"{name} / 60 AS {name}" for name in (*QUARTILES, "whisker_low", "whisker_high")
    )
    return box_stats.selectExpr("substationid", "n", *minute_exprs, "outlier_count")


def substation_daily_downtime(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute daily minutes with any equipment out per substation, counting overlaps once."""
    outages = read_cleaned_outages(spark, data_dir, period)
    downtime = daily_coverage(outages, ["substationid"], "starttime", "endtime")
    return downtime.withColumnRenamed("minutes", "down_minutes")


def peak_concurrent_outages(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each substation's peak number of concurrent bookings and when it first occurred."""
    outages = read_cleaned_outages(spark, data_dir, period)
    peaks = peak_overlap(outages, "substationid", "outageid", "starttime", "endtime")
    return peaks.withColumnRenamed("member_count", "booking_count")


def approx_distinct_outages(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Estimate distinct booking and equipment counts per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    # xxhash64 skips nulls, so add a flag to distinguish a null type from a null equipment ID.
    equipment_hash = (
        "xxhash64(substationid, equipmenttype IS NULL, equipmenttype, equipmentid)"
    )
    monthly_sketches = (
        read_cleaned_outages(spark, data_dir, period)
        .groupBy(F.expr("trunc(date(starttime), 'MONTH') AS month"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"hll_sketch_agg(outageid, {SKETCH_BITS}) AS bookings"),
            F.expr(f"hll_sketch_agg({equipment_hash}, {SKETCH_BITS}) AS equipment"),
        )
    )
    period_labels = F.array(
        month_label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period_label", F.explode(period_labels))
        .groupBy("period_label")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(bookings)) AS booking_estimate"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(equipment)) AS equipment_estimate"
            ),
        )
    )


def outage_resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each booking to its final resubmission so rescheduled work can be counted once."""
    return resolve_rebooking_chains(read_table(spark, data_dir, "outage_detail"))


def resolve_rebooking_chains(records: DataFrame) -> DataFrame:
    """Return ``final_outageid`` and ``hops`` per booking, or set ``loops`` if it reaches a cycle.

    A booking's successor is its highest ``resubmitoutageid``, ignoring self-references and
    references to bookings that do not exist.
    """
    bookings = materialize(records.select("outageid").distinct())
    edges = (
        records.filter("resubmitoutageid != outageid")
        .selectExpr("outageid AS node", "resubmitoutageid AS successor")
        .distinct()
        .join(bookings.toDF("successor"), "successor", "left_semi")
        .groupBy("node")
        .agg(F.expr("max(successor) AS successor"))
    )
    chains = bookings.join(follow_chains(edges), F.expr("outageid = node"), "left")
    return chains.selectExpr(
        "outageid",
        "IF(node IS NULL, outageid, final) AS final_outageid",
        "IF(node IS NULL, 0, hops) AS hops",
        "node IS NOT NULL AND final IS NULL AS loops",
    )
