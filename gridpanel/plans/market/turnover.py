"""Market turnover of energy and reserve services by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import month_label
from gridpanel.operators.reshape import union_by_name
from gridpanel.plans.market.daily import INTERVAL_KEYS, select_valid_records
from gridpanel.schemas import RESERVE_SERVICES
from gridpanel.sources.tables import read_table

INTERVALS_PER_HOUR = 12

# Maps each product to its price column in dispatch_price and quantity column in region_summary.
PRODUCTS = {
    "energy": ("rrp", "totaldemand"),
    **{
        service: (f"{service}rrp", f"{service}localdispatch")
        for service in RESERVE_SERVICES
    },
}


def market_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, turnover and volume-weighted price per region and product.

    Prices peak with demand, so an unweighted mean understates the price paid.
    """
    prices = read_table(spark, data_dir, "dispatch_price")
    return compute_monthly_turnover(
        prices, read_table(spark, data_dir, "region_summary")
    )


def compute_monthly_turnover(prices: DataFrame, summaries: DataFrame) -> DataFrame:
    """Aggregate monthly turnover over five-minute intervals with both a price and a quantity.

    Duplicates and reruns are averaged per interval to avoid double counting, using a single
    aggregation for both feeds and all products. ``weighted_price`` is null unless the volume is
    positive.
    """
    price_columns, quantity_columns = zip(*PRODUCTS.values())
    feeds = [
        select_valid_records(prices, price_columns),
        select_valid_records(summaries, quantity_columns),
    ]
    mean_exprs = (F.avg(name).alias(name) for name in price_columns + quantity_columns)
    stack_args = ", ".join(
        f"'{product}', {', '.join(columns)}" for product, columns in PRODUCTS.items()
    )
    return (
        union_by_name(feeds)
        .groupBy(*INTERVAL_KEYS)
        .agg(*mean_exprs)
        .withColumn("month_label", month_label("settlementdate"))
        .selectExpr(
            "*", f"stack({len(PRODUCTS)}, {stack_args}) AS (product, price, quantity)"
        )
        .filter("price IS NOT NULL AND quantity IS NOT NULL")
        .groupBy("regionid", "month_label", "product")
        .agg(
            F.expr("count(*) AS interval_count"),
            F.expr(f"sum(quantity) / {INTERVALS_PER_HOUR} AS volume_mwh"),
            F.expr(f"sum(price * quantity) / {INTERVALS_PER_HOUR} AS turnover"),
            F.expr("avg(price) AS mean_price"),
        )
        .selectExpr(
            "*", "IF(volume_mwh > 0, turnover / volume_mwh, NULL) AS weighted_price"
        )
    )
