"""Daily spot price statistics, updated incrementally from a stream of dispatch records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpanel.functions.times import day_of
from gridpanel.plans.market.daily import select_valid_records
from gridpanel.schemas import DAY_KEYS
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import resolve_output_location
from gridpanel.storage.stored_table import StoredTable
from gridpanel.streaming.inbox import AVAILABLE_NOW_TRIGGER, replay_table, start_stream


def stream_daily_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the dispatch prices added since the last run and return the daily statistics."""
    folder = resolve_output_location(spark, output_dir)
    columns = ("settlementdate", "regionid", "lastchanged", "rrp")
    stream = replay_table(
        data_dir, "dispatch_price", columns, folder / "inbox", F.year("lastchanged")
    )
    start_price_stream(stream, folder).awaitTermination()
    return read_daily_prices(folder)


def start_price_stream(
    records: DataFrame,
    folder: Location,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that merges each batch's counts, sum, min and max into the daily totals.

    The table is the only state, so there is no watermark and late records are never dropped.
    """
    totals_table = _get_totals_table(folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        partial_aggs = select_valid_records(batch_df, ["rrp"]).withColumns(
            {
                "obs_date": day_of("settlementdate"),
                "row_count": F.lit(1),
                "price_count": F.expr("int(rrp IS NOT NULL)"),
                **dict.fromkeys(("price_sum", "min_rrp", "max_rrp"), F.col("rrp")),
            }
        )
        totals_table.merge(
            batch_id, _merge_daily_totals(partial_aggs), _merge_daily_totals
        )

    return start_stream(records, folder, process_batch, trigger)


def read_daily_prices(folder: Location) -> DataFrame:
    """Return the record count and the mean, min and max price per day and region."""
    mean_sql = "try_divide(price_sum, price_count) AS mean_rrp"
    return (
        _get_totals_table(folder)
        .read()
        .selectExpr(*DAY_KEYS, "row_count", mean_sql, "min_rrp", "max_rrp")
    )


def _get_totals_table(folder: Location) -> StoredTable:
    schema = (
        "obs_date date, regionid string, row_count bigint, price_count bigint, "
        "price_sum double, min_rrp double, max_rrp double"
    )
    return StoredTable(folder / "daily_prices", schema, F.year("obs_date"))


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*DAY_KEYS).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("row_count", "price_count", "price_sum")
        ),
        F.expr("min(min_rrp) AS min_rrp"),
        F.expr("max(max_rrp) AS max_rrp"),
    )
