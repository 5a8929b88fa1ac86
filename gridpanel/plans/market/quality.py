"""Completeness and reconciliation checks for the loaded market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import interval_end, month_label
from gridpanel.operators.reshape import union_tagged
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.market.daily import (
    INTERVAL_KEYS,
    select_valid_records,
    read_spot_prices,
)
from gridpanel.schemas import MARKET_DATASETS, MarketDataset
from gridpanel.sources.tables import read_table


def market_month_coverage(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count rows, intervals, days and nulls by table, region and month, filling gaps with zeros."""

    def read_main_measure(dataset: MarketDataset) -> DataFrame:
        records = select_valid_records(
            read_table(spark, data_dir, dataset.table), [dataset.main_measure]
        )
        return records.withColumnRenamed(dataset.main_measure, "value")

    tables = {dataset.table: read_main_measure(dataset) for dataset in MARKET_DATASETS}
    keys = ["table_name", "regionid", "month"]
    counts = (
        union_tagged(tables, "table_name")
        .filter(period.holds_time("settlementdate"))
        .groupBy("table_name", *INTERVAL_KEYS)
        .agg(
            F.expr("count(*) AS records"), F.expr("count_if(value IS NULL) AS missing")
        )
        .withColumn("month", F.expr("trunc(date(settlementdate), 'MONTH')"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(records) AS row_count"),
            F.expr("count(*) AS interval_count"),
            F.expr(
                "bit_count(bit_or(shiftleft(1L, day(settlementdate)))) AS day_count"
            ),
            F.expr("sum(missing) AS missing_count"),
        )
    )
    expected = (
        read_table(spark, data_dir, "market_regions")
        .select("regionid", F.explode(period.months()).alias("month"))
        .withColumn("month_label", month_label("month"))
        .withColumn("table_name", F.explode(F.lit(list(tables))))
    )
    zero_filled = (
        f"coalesce({name}, 0L) AS {name}" for name in counts.columns if name not in keys
    )
    return expected.join(counts, keys, "left").selectExpr(
        "table_name", "regionid", "month_label", *zero_filled
    )


def dispatch_trading_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile mean dispatch and trading prices for each region and half-hour interval."""
    feeds = {
        feed: read_spot_prices(spark, data_dir, f"{feed}_price")
        for feed in ("dispatch", "trading")
    }
    half_hourly_prices = (
        union_tagged(feeds, "feed")
        .groupBy("regionid", interval_end("settlementdate", 30).alias("half_hour_end"))
        .agg(
            *(
                F.expr(f"avg(rrp) FILTER (WHERE feed = '{feed}') AS {feed}_rrp")
                for feed in feeds
            )
        )
    )
    status_sql = f"""CASE
        WHEN trading_rrp IS NULL THEN 'dispatch_only'
        WHEN dispatch_rrp IS NULL THEN 'trading_only'
        WHEN round(abs(dispatch_rrp - trading_rrp), 6) <= {tolerance!r}D THEN 'agree'
        ELSE 'differ'
    END"""
    return half_hourly_prices.withColumn("verdict", F.expr(status_sql))
