"""Streaming join of published prices with the demand from the same pricing run.

Either feed can be arbitrarily late, so a stream-stream join would drop pairs with a watermark and
accumulate unbounded state without one. Both feeds are persisted to a stored table instead, and
each batch reads only the days it affects.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpanel.functions.numbers import nan_to_null
from gridpanel.functions.times import day_of, interval_end, month_index
from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.reshape import union_tagged
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import resolve_output_location
from gridpanel.storage.stored_table import StoredTable
from gridpanel.streaming.inbox import AVAILABLE_NOW_TRIGGER, replay_table, start_stream

# Maximum difference in publication time for two records to match.
JOIN_WINDOW_MINUTES = 60

_JOIN_KEYS = ["settlementdate", "regionid", "runno", "intervention"]
_VOLUME_COLUMNS = ["totaldemand", "availablegeneration"]
_VALUE_COLUMNS = ["rrp", *_VOLUME_COLUMNS]
_PAIR_SCHEMA = (
    "settlementdate timestamp_ntz, regionid string, runno bigint, intervention int, "
    "rrp double, totaldemand double, availablegeneration double"
)
_FEED_SCHEMA = f"{_PAIR_SCHEMA}, feed string, slot timestamp_ntz, earliest timestamp_ntz, latest timestamp_ntz"


def stream_price_demand_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the price and demand records added since the last run and return all pairs so far."""
    folder = resolve_output_location(spark, output_dir)

    def replay_feed(table: str, value_columns: list[str]) -> DataFrame:
        columns = [*_JOIN_KEYS, "lastchanged", *value_columns]
        return replay_table(
            data_dir, table, columns, folder / f"inbox_{table}", F.year("lastchanged")
        )

    prices, summaries = run_concurrently(
        spark,
        lambda: replay_feed("dispatch_price", ["rrp"]),
        lambda: replay_feed("region_summary", _VOLUME_COLUMNS),
    )
    start_price_demand_stream(prices, summaries, folder).awaitTermination()
    return get_pairs_table(folder).read()


def start_price_demand_stream(
    prices: DataFrame,
    summaries: DataFrame,
    folder: Location,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that appends each batch to the feed history and stores newly matched pairs."""
    history_table = StoredTable(
        folder / "feed_history", _FEED_SCHEMA, month_index("settlementdate")
    )
    pairs_table = get_pairs_table(folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        history_table.append(batch_id, _compact_records(batch_df))
        new_records = history_table.read_last_delivery()
        partitions = history_table.last_parts
        date_filter = _build_date_filter(new_records)
        matched = _join_with_history(
            new_records, history_table.read(partitions).filter(date_filter)
        )
        pairs_table.append(
            batch_id, matched.subtract(pairs_table.read(partitions).filter(date_filter))
        )

    feeds = {
        "price": prices.select(*_JOIN_KEYS, "lastchanged", "rrp"),
        "demand": summaries.select(*_JOIN_KEYS, "lastchanged", *_VOLUME_COLUMNS),
    }
    return start_stream(union_tagged(feeds, "feed"), folder, process_batch, trigger)


def get_pairs_table(folder: Location) -> StoredTable:
    """Return the table of distinct price-demand pairs matched so far."""
    return StoredTable(
        folder / "price_demand_pairs", _PAIR_SCHEMA, month_index("settlementdate")
    )


def _build_date_filter(records: DataFrame) -> Column:
    """Build a filter on the records' settlement dates, with a range per month for data skipping."""
    days = sorted(
        day for (day,) in records.select(day_of("settlementdate")).distinct().collect()
    )
    days_by_month = (
        list(group) for _, group in groupby(days, lambda day: day.replace(day=1))
    )
    ranges_sql = " OR ".join(
        f"settlementdate >= TIMESTAMP_NTZ '{month_days[0]}'"
        f" AND settlementdate < TIMESTAMP_NTZ '{month_days[-1]}' + INTERVAL 1 DAY"
        for month_days in days_by_month
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(
        f"({ranges_sql}) AND date(settlementdate) IN ({date_literals})"
        if days
        else "false"
    )


def _compact_records(records: DataFrame) -> DataFrame:
    """Deduplicate records per join-window time slot, keeping their min and max publication time."""
    return (
        records.dropna(subset=[*_JOIN_KEYS, "lastchanged"])
        .withColumns({name: nan_to_null(name) for name in _VALUE_COLUMNS})
        .withColumn("slot", interval_end("lastchanged", JOIN_WINDOW_MINUTES))
        .groupBy(*_JOIN_KEYS, *_VALUE_COLUMNS, "feed", "slot")
        .agg(
            F.expr("min(lastchanged) AS earliest"), F.expr("max(lastchanged) AS latest")
        )
    )


def _join_with_history(new_records: DataFrame, history: DataFrame) -> DataFrame:
    """Join new records to the other feed's records in the same or an adjacent time slot.

    Each time range is shorter than the join window, so two ranges contain a matching pair if and
    only if the gap between them is at most the window.
    """
    interval = f"INTERVAL {JOIN_WINDOW_MINUTES} MINUTES"
    probe_rows = new_records.selectExpr(
        *_JOIN_KEYS,
        "IF(feed = 'price', 'demand', 'price') AS feed",
        f"explode(array(slot - {interval}, slot, slot + {interval})) AS slot",
        f"struct(earliest, latest, {', '.join(_VALUE_COLUMNS)}) AS new",
    )
    return (
        probe_rows.join(history, [*_JOIN_KEYS, "feed", "slot"])
        .filter(
            f"latest >= new.earliest - {interval} AND earliest <= new.latest + {interval}"
        )
        .selectExpr(
            *_JOIN_KEYS,
            *(f"coalesce(new.{name}, {name}) AS {name}" for name in _VALUE_COLUMNS),
        )
    )
