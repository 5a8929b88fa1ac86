"""Load a published station list as the gazetteer used to match substation codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.ordered import add_row_numbers
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import read_cleaned_outages
from gridpanel.plans.substations.matching import (
    select_mapping_columns,
    count_outages_by_code,
    build_station_index,
    get_regions_by_state,
)
from gridpanel.sources.headed_csv import read_named_columns
from gridpanel.sources.tables import read_table
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import materialize


def load_gazetteer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    station_list: str = "",
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Load a published station list and count the codes and outage rows matched to each station.

    ``station_list`` is a CSV path, defaulting to ``stations.csv`` in ``data_dir``. Writes
    ``substation_gazetteer.parquet`` in the matching jobs' input format, and ``substation_mapping``.
    """
    out = OutputFolder(spark, output_dir)
    published = read_published_stations(
        Location(spark, station_list or f"{data_dir}/stations.csv")
    )
    stations = out.write("substation_gazetteer.parquet", published)
    regions = read_table(spark, data_dir, "market_regions")
    codes = count_outages_by_code(read_cleaned_outages(spark, data_dir, period))
    matches = materialize(
        build_station_index(stations, regions).best_matches(codes, "substationid")
    )
    out.write("substation_mapping", select_mapping_columns(matches))
    match_counts = matches.groupBy("station_no").agg(
        F.expr("count(*) AS code_count"), F.expr("sum(outage_rows) AS outage_rows")
    )
    return (
        stations.join(get_regions_by_state(regions), "state_name", "left")
        .join(match_counts, "station_no", "left")
        .select(
            "station_no",
            "station_name",
            "state_name",
            "regionid",
            "code_count",
            "outage_rows",
        )
        .fillna(0)
    )


def read_published_stations(location: Location) -> DataFrame:
    """Read the ``name`` and ``state`` columns into the gazetteer schema, numbered in file order."""
    records = read_named_columns(location, ["name", "state"], numbered=True)
    return add_row_numbers(records, ["file_path", "line_no"], "station_no").selectExpr(
        "station_no",
        "name AS station_name",
        "state AS state_name",
        "int(NULL) AS voltage_kv",
    )
