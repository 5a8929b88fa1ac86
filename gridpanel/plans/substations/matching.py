"""Fuzzy-match substation codes to the gazetteer by name, since the two share no join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.similarity import EDIT_DISTANCE
from gridpanel.operators.similarity_join import NameIndex
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import read_cleaned_outages
from gridpanel.sources.tables import read_table
from gridpanel.storage.outputs import OutputFolder

# Matches scoring below this threshold should be reviewed manually.
STRONG_MATCH_THRESHOLD = 80


def substation_region_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Write each code's best-matching station and its region to ``substation_mapping``."""
    outages = read_cleaned_outages(spark, data_dir, period)
    mapping = map_substations(outages, read_stations(spark, data_dir))
    return OutputFolder(spark, output_dir).write("substation_mapping", mapping)


def substation_match_edit_distance(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Match each code to its nearest station by edit distance, to cross-check its region."""
    codes = get_distinct_codes(read_cleaned_outages(spark, data_dir, period))
    matches = read_stations(spark, data_dir).best_matches(
        codes, "substationid", EDIT_DISTANCE
    )
    return matches.selectExpr(
        "substationid",
        "station_no",
        "station_name AS matched_station_name",
        "regionid",
        "match_score",
    )


def substation_match_review(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    shortlist: int = 3,
) -> DataFrame:
    """Return the top candidate stations and the outage row count for each weakly matched code."""
    codes = count_outages_by_code(read_cleaned_outages(spark, data_dir, period))
    return (
        read_stations(spark, data_dir)
        .best_matches(codes, "substationid", top=shortlist)
        .withColumn(
            "best_score", F.max("match_score").over(Window.partitionBy(*codes.columns))
        )
        .filter(f"best_score < {STRONG_MATCH_THRESHOLD}")
        .selectExpr(
            "substationid",
            "match_rank AS candidate_rank",
            "station_no",
            "station_name",
            "regionid",
            "match_score",
            "outage_rows",
        )
    )


def region_match_exposure(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the share of each region's outage rows that come from weakly matched codes."""
    codes = count_outages_by_code(read_cleaned_outages(spark, data_dir, period))
    is_weak = f"match_score < {STRONG_MATCH_THRESHOLD}"
    return (
        read_stations(spark, data_dir)
        .best_matches(codes, "substationid")
        .groupBy("regionid")
        .agg(
            F.expr("count(*) AS code_count"),
            F.expr(f"count_if({is_weak}) AS weak_code_count"),
            F.expr("sum(outage_rows) AS row_count"),
            F.expr(f"sum(IF({is_weak}, outage_rows, 0)) AS weak_row_count"),
        )
        .selectExpr("*", "weak_row_count / row_count AS weak_row_share")
    )


def approx_substation_match(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    min_score: int = STRONG_MATCH_THRESHOLD,
) -> DataFrame:
    """Map codes faster by finding only the strong matches; weakly matched codes get nulls."""
    codes = get_distinct_codes(read_cleaned_outages(spark, data_dir, period))
    strong_matches = read_stations(spark, data_dir).strong_matches(
        codes, "substationid", min_score
    )
    mapping = codes.join(strong_matches, "substationid", "left")
    return mapping.select("substationid", "station_no", "regionid", "match_score")


def read_stations(spark: SparkSession, data_dir: str) -> NameIndex:
    """Read the gazetteer and market regions from ``data_dir`` and build the station index."""
    gazetteer = read_table(spark, data_dir, "substation_gazetteer")
    return build_station_index(gazetteer, read_table(spark, data_dir, "market_regions"))


def build_station_index(gazetteer: DataFrame, regions: DataFrame) -> NameIndex:
    """Index stations whose state exactly matches a region's, with the state's lowest region ID."""
    stations = gazetteer.selectExpr("station_no", "station_name", "state_name")
    stations_with_region = stations.join(get_regions_by_state(regions), "state_name")
    return NameIndex(stations_with_region, "station_name", tie_order="station_no")


def get_regions_by_state(regions: DataFrame) -> DataFrame:
    """Return the lowest ``regionid`` for each state."""
    return regions.groupBy("state_name").agg(F.expr("min(regionid) AS regionid"))


def get_distinct_codes(df: DataFrame) -> DataFrame:
    """Return the distinct substation codes, without normalisation."""
    return df.select("substationid").distinct()


def map_substations(df: DataFrame, station_index: NameIndex) -> DataFrame:
    """Map each distinct code in ``df`` to its best-matching station, with no minimum score."""
    return select_mapping_columns(
        station_index.best_matches(get_distinct_codes(df), "substationid")
    )


def select_mapping_columns(matches: DataFrame) -> DataFrame:
    """Project the best matches onto the ``substation_mapping`` output schema."""
    return matches.selectExpr(
        "substationid",
        "station_name AS matched_station_name",
        "state_name",
        "regionid",
        "match_score",
    )


def count_outages_by_code(outages: DataFrame) -> DataFrame:
    """Count the rows for each substation code as ``outage_rows``."""
    return outages.groupBy("substationid").agg(F.expr("count(*) AS outage_rows"))
