"""Five-minute price statistics: distribution, volatility, spikes and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import day_of, month_label, season_of
from gridpanel.operators.ordered import sessionize, add_rolling_columns
from gridpanel.operators.quantiles import exact_quantiles, profile_numeric_columns
from gridpanel.operators.statistics import correlation_matrix, pearson
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.market.daily import (
    INTERVAL_KEYS,
    read_prices_and_volumes,
    read_spot_prices,
)
from gridpanel.schemas import DISPATCH_PRICE, RESERVE_SERVICES
from gridpanel.sources.tables import read_table
from gridpanel.storage.scratch import Lookup, materialize

INTERVAL_MINUTES = 5
PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000

# Smaller standard deviations are floating-point noise from equal prices and are treated as 0.
MIN_VOLATILITY = 1e-6


def interval_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each measure over all dispatch price records."""
    return profile_numeric_columns(
        read_table(spark, data_dir, "dispatch_price"), DISPATCH_PRICE.measures
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate spot price percentiles by region and month using mergeable sketches."""
    quantiles = F.percentile_approx(
        "rrp", [pct / 100 for pct in PERCENTILES], PERCENTILE_ACCURACY
    )
    monthly_stats = (
        read_spot_prices(spark, data_dir)
        .groupBy("regionid", F.expr("trunc(date(settlementdate), 'MONTH') AS month"))
        .agg(F.expr("count(*) AS n"), quantiles.alias("levels"))
    )
    return monthly_stats.select(
        "*", F.posexplode("levels").alias("place", "rrp")
    ).select(
        "regionid",
        month_label("month").alias("month_label"),
        F.get(F.lit(list(PERCENTILES)), "place").alias("pct"),
        "n",
        "rrp",
    )


def interval_price_volatility(
    spark: SparkSession, data_dir: str, intervals: int = 3
) -> DataFrame:
    """Compute each interval's mean spot price and its rolling standard deviation per region."""
    prices = (
        read_spot_prices(spark, data_dir)
        .groupBy(*INTERVAL_KEYS)
        .agg(F.expr("avg(rrp) AS rrp"))
        .withColumn("day", day_of("settlementdate"))
    )
    with_stddev = add_rolling_columns(
        prices,
        ["regionid"],
        "day",
        "settlementdate",
        intervals,
        lambda window: {"deviation": F.stddev_samp("rrp").over(window)},
    )
    volatility_sql = (
        f"IF(deviation < {MIN_VOLATILITY}D, 0, deviation) AS rrp_volatility"
    )
    return with_stddev.selectExpr(*INTERVAL_KEYS, "rrp", volatility_sql)


def price_spike_episodes(
    spark: SparkSession, data_dir: str, quantile: float = 0.9
) -> DataFrame:
    """Find runs of consecutive intervals with a spot price above the region's exact quantile."""
    prices = materialize(
        read_spot_prices(spark, data_dir)
        .groupBy(*INTERVAL_KEYS)
        .agg(F.expr("max(rrp) AS rrp"))
    )
    thresholds = exact_quantiles(prices, ["regionid"], "rrp", {"threshold": quantile})
    spikes = prices.join(Lookup(thresholds).join_side, "regionid").filter(
        "rrp > threshold"
    )
    runs = sessionize(
        spikes, ["regionid", "threshold"], "settlementdate", "rrp", INTERVAL_MINUTES
    )
    return runs.selectExpr(
        "regionid",
        "first_time AS first_interval",
        "last_time AS last_interval",
        "row_count AS interval_count",
        "peak AS peak_rrp",
        "threshold",
    )


def reserve_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the energy price and eight reserve prices per region."""
    records = read_table(spark, data_dir, "dispatch_price").filter(
        "regionid IS NOT NULL"
    )
    price_cols = ["rrp", *(f"{service}rrp" for service in RESERVE_SERVICES)]
    return correlation_matrix(records, price_cols, by=["regionid"])


def price_demand_correlation(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the correlation between interval spot price and demand by region and season."""
    intervals = (
        read_prices_and_volumes(spark, data_dir, ["totaldemand"])
        .filter(period.holds_time("settlementdate"))
        .groupBy(*INTERVAL_KEYS)
        .agg(F.expr("avg(rrp) AS rrp"), F.expr("avg(totaldemand) AS demand"))
        .filter("rrp IS NOT NULL AND demand IS NOT NULL")
    )
    return intervals.groupBy(
        "regionid", season_of("settlementdate").alias("season")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(rrp) AS mean_rrp"),
        F.expr("avg(demand) AS mean_demand"),
        pearson("rrp", "demand").alias("r"),
    )
