"""Helpers for reading market records and aggregating them by day or interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import day_of
from gridpanel.operators.reshape import union_by_name
from gridpanel.schemas import DAY_KEYS
from gridpanel.sources.tables import read_table

INTERVAL_KEYS = ("regionid", "settlementdate")


def select_valid_records(records: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select the keys and measures, dropping rows with a null key and converting NaN to null."""
    return records.filter(
        "regionid IS NOT NULL AND settlementdate IS NOT NULL"
    ).selectExpr(
        *INTERVAL_KEYS, *(f"nanvl({name}, NULL) AS {name}" for name in measures)
    )


def compute_daily_means(records: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean of each measure by date and region, ignoring nulls and NaNs."""
    df = select_valid_records(records, measures).withColumn(
        "obs_date", day_of("settlementdate")
    )
    if not measures:
        return df.select(*DAY_KEYS).distinct()
    return df.groupBy(*DAY_KEYS).agg(
        *(F.expr(f"avg({name}) AS {name}") for name in measures)
    )


def read_spot_prices(
    spark: SparkSession, data_dir: str, table: str = "dispatch_price"
) -> DataFrame:
    """Read ``(regionid, settlementdate, rrp)``, dropping rows with any null or NaN value."""
    return select_valid_records(read_table(spark, data_dir, table), ["rrp"]).filter(
        "rrp IS NOT NULL"
    )


def read_prices_and_volumes(
    spark: SparkSession, data_dir: str, volume_cols: Sequence[str]
) -> DataFrame:
    """Union the price and volume records, filling missing columns with nulls.

    Grouping the result by interval combines the two feeds without the fan-out that a join would
    cause on duplicate keys.
    """
    volumes = select_valid_records(
        read_table(spark, data_dir, "region_summary"), volume_cols
    )
    return union_by_name([read_spot_prices(spark, data_dir), volumes])
