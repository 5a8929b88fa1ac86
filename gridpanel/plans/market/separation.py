"""Spot price separation between regions, which occurs when interconnectors are congested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.quantiles import exact_quantiles
from gridpanel.operators.statistics import pearson
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.market.interval_panel import read_intervals
from gridpanel.storage.scratch import materialize

_PAIR_YEAR_KEYS = ["region_a", "region_b", "obs_year"]
_GAP_QUANTILES = {"median_gap": 0.5, "p90_gap": 0.9}
# Round gaps so that floating-point error between equal means is not reported as a difference.
_GAP_DECIMALS = 6


def regional_price_separation(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute yearly price gaps per region pair and their correlation with open outages."""
    feeds = {"dispatch_price": ["rrp"]}
    return compute_price_gaps(
        read_intervals(spark, data_dir, period, feeds, ["open_bookings"])
    )


def compute_price_gaps(intervals: DataFrame) -> DataFrame:
    """Compute yearly gap statistics per region pair over the intervals where both have a price.

    ``intervals`` has one row per region and timestamp, so the self-join fan-out is bounded by the
    number of regions, regardless of the number of source records.
    """
    prices = materialize(intervals.filter("rrp IS NOT NULL"))
    left_df, right_df = (
        prices.selectExpr(
            "settlementdate",
            f"regionid AS region_{suffix}",
            f"rrp AS rrp_{suffix}",
            f"open_bookings AS open_{suffix}",
        )
        for suffix in "ab"
    )
    pairs = (
        left_df.join(right_df, "settlementdate")
        .filter("region_a < region_b")
        .selectExpr(
            "*",
            "year(settlementdate) AS obs_year",
            f"round(abs(rrp_a - rrp_b), {_GAP_DECIMALS}) AS gap",
            "open_a + open_b AS outage_load",
        )
    )
    means = {f"mean_{name}": F.avg(name) for name in ("rrp_a", "rrp_b", "gap")}
    stats = pairs.groupBy(*_PAIR_YEAR_KEYS).agg(
        *(mean.alias(name) for name, mean in means.items()),
        pearson("gap", "outage_load").alias("r_outages"),
    )
    joined = stats.join(
        exact_quantiles(pairs, _PAIR_YEAR_KEYS, "gap", _GAP_QUANTILES), _PAIR_YEAR_KEYS
    )
    return joined.select(*_PAIR_YEAR_KEYS, "n", *means, *_GAP_QUANTILES, "r_outages")
