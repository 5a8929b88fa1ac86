"""Apply manual corrections to the substation mapping and the daily outage aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.reshape import full_outer_join
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import read_cleaned_outages
from gridpanel.plans.outages.daily import region_days, aggregate_substation_spans
from gridpanel.plans.substations.matching import map_substations, read_stations
from gridpanel.schemas import DAY_KEYS, OUTAGE_MEASURES
from gridpanel.sources.tables import read_table
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import Lookup, materialize


def apply_mapping_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Apply ``checked_substations`` to the mapping and return the daily outages before and after.

    Reads ``substation_mapping`` and ``daily_outages`` from the output folder, building them if they
    are missing. Neither is modified, so the job is idempotent: rerunning with the same corrections
    writes the same ``corrected_mapping`` and ``restated_daily_outages``. Invalid corrections are
    reported in ``unapplied_corrections``.
    """
    out = OutputFolder(spark, output_dir)
    spans, station_index = run_concurrently(
        spark,
        lambda: aggregate_substation_spans(
            read_cleaned_outages(spark, data_dir, period)
        ),
        lambda: read_stations(spark, data_dir),
    )
    mapping = _stored(
        out, "substation_mapping", lambda: map_substations(spans, station_index)
    )
    daily = _stored(
        out, "daily_outages", lambda: region_days(spans, Lookup(mapping).join_side)
    )

    raw_corrections = read_table(spark, data_dir, "checked_substations")
    corrections = materialize(
        validate_corrections(raw_corrections, mapping, station_index.candidates)
    )
    unapplied = corrections.filter("problem IS NOT NULL")
    out.report(
        "unapplied_corrections",
        unapplied.select("substationid", "station_no", "problem"),
    )
    corrected = out.write("corrected_mapping", correct_mapping(mapping, corrections))

    restated = materialize(restate_daily_outages(daily, spans, mapping, corrected))
    updated_daily = restated.select(*DAY_KEYS, "count_after", "minutes_after").dropna()
    out.write(
        "restated_daily_outages",
        updated_daily.toDF(*DAY_KEYS, *OUTAGE_MEASURES),
        DAY_KEYS,
    )
    return restated


def validate_corrections(
    raw_corrections: DataFrame, mapping: DataFrame, stations: DataFrame
) -> DataFrame:
    """Deduplicate corrections, join station details and set ``problem`` on invalid rows."""
    corrections = raw_corrections.select("substationid", "station_no").distinct()
    mapped = corrections.join(mapping, "substationid", "left_semi")
    station_counts = mapped.groupBy("substationid").agg(F.expr("count(*) AS choices"))
    problem_sql = """CASE
        WHEN choices IS NULL THEN 'code_not_in_mapping'
        WHEN choices > 1 THEN 'several_stations'
        WHEN regionid IS NULL THEN 'not_a_market_station'
    END"""
    return (
        corrections.join(station_counts, "substationid", "left")
        .join(stations, "station_no", "left")
        .withColumn("problem", F.expr(problem_sql))
        .drop("choices")
    )


def correct_mapping(mapping: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply valid corrections to the mapping, flagged ``set_by_hand`` and with a null score."""
    overrides = corrections.filter("problem IS NULL").selectExpr(
        "substationid", "station_name AS matched_station_name", "state_name", "regionid"
    )
    unchanged = mapping.join(overrides, "substationid", "left_anti")
    corrected = unchanged.unionByName(overrides, allowMissingColumns=True)
    return corrected.withColumn("set_by_hand", F.isnull("match_score"))


def restate_daily_outages(
    daily: DataFrame, spans: DataFrame, mapping: DataFrame, corrected: DataFrame
) -> DataFrame:
    """Restate ``daily`` by moving the outages of remapped codes from their old to new regions."""
    old_regions, new_regions = (
        df.select("substationid", "regionid") for df in (mapping, corrected)
    )
    tables = {
        ("count_before", "minutes_before"): daily,
        ("moved_in", "minutes_in"): region_days(
            spans, Lookup(new_regions.subtract(old_regions)).join_side
        ),
        ("moved_out", "minutes_out"): region_days(
            spans, Lookup(old_regions.subtract(new_regions)).join_side
        ),
    }
    renamed = [
        table.select(*DAY_KEYS, *OUTAGE_MEASURES).toDF(*DAY_KEYS, *aliases)
        for aliases, table in tables.items()
    ]
    stale_error_sql = "raise_error('the stored daily outages are not those of this history and mapping')"
    return (
        full_outer_join(renamed, DAY_KEYS)
        .fillna(0, ["moved_in", "moved_out", "minutes_in", "minutes_out"])
        .withColumn("count", F.expr("zeroifnull(count_before) - moved_out + moved_in"))
        .withColumn(
            "minutes", F.expr("zeroifnull(minutes_before) - minutes_out + minutes_in")
        )
        .selectExpr(
            *DAY_KEYS,
            "count_before",
            "minutes_before",
            f"IF(count < moved_in, {stale_error_sql}, nullif(count, 0)) AS count_after",
            "IF(count > 0, minutes, NULL) AS minutes_after",
            "moved_in",
            "moved_out",
        )
    )


def _stored(out: OutputFolder, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    location = out.location / name
    if (location / "_SUCCESS").exists():
        return location.spark.read.parquet(location.pattern)
    return out.write(name, build())
