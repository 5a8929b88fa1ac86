"""Daily outage totals, updated incrementally from a stream of outage records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpanel.functions.times import parse_timestamp
from gridpanel.operators.similarity_join import NameIndex
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import CLEANED_COLUMNS, cleaned_outages
from gridpanel.plans.outages.daily import region_days, aggregate_substation_spans
from gridpanel.plans.substations.matching import map_substations, read_stations
from gridpanel.schemas import DAY_KEYS, OUTAGE_MEASURES
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import resolve_output_location
from gridpanel.storage.stored_table import StoredTable
from gridpanel.streaming.inbox import AVAILABLE_NOW_TRIGGER, replay_table, start_stream


def stream_daily_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Stream the outage records added since the last run and return the daily totals."""
    folder = resolve_output_location(spark, output_dir)
    columns = (*CLEANED_COLUMNS, "lastchanged")
    year = F.year(parse_timestamp(F.col("lastchanged")))
    stream = replay_table(data_dir, "outage_detail", columns, folder / "inbox", year)
    start_outage_stream(
        stream, read_stations(spark, data_dir), folder, period
    ).awaitTermination()
    return get_daily_outages_table(folder).read()


def start_outage_stream(
    records: DataFrame,
    stations: NameIndex,
    folder: Location,
    period: Period = STUDY_PERIOD,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that maps new substation IDs and merges each batch into the daily totals."""
    mapping_table = get_mapping_table(folder)
    daily_table = get_daily_outages_table(folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        spans = aggregate_substation_spans(batch_df)
        unmapped = spans.join(mapping_table.read(), "substationid", "left_anti")
        if not unmapped.isEmpty():
            mapping_table.append(batch_id, map_substations(unmapped, stations))
        daily_table.merge(
            batch_id, region_days(spans, mapping_table.read()), _merge_daily_totals
        )

    return start_stream(
        cleaned_outages(records, period), folder, process_batch, trigger
    )


def get_mapping_table(folder: Location) -> StoredTable:
    """Return the table that maps each substation ID seen so far to its station and region."""
    schema = (
        "substationid string, matched_station_name string, state_name string, "
        "regionid string, match_score int"
    )
    return StoredTable(folder / "substation_mapping", schema)


def get_daily_outages_table(folder: Location) -> StoredTable:
    """Return the table of outage record counts and total minutes per day and region."""
    schema = "obs_date date, regionid string, outage_count bigint, total_duration_minutes double"
    return StoredTable(folder / "daily_outages", schema, F.year("obs_date"))


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy(*DAY_KEYS).agg(
        *(F.sum(name).alias(name) for name in OUTAGE_MEASURES)
    )
