"""Build the panel: one row per date and region, with the daily measures of all five sources.

Measures are null where a source has no matching row. In particular, a day without outages has a
null ``outage_count``, not 0, so correlations, means and statistical tests exclude those days.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.reshape import full_outer_join
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.market.daily import compute_daily_means
from gridpanel.plans.outages.daily import read_daily_outages
from gridpanel.plans.weather.daily import read_regional_weather
from gridpanel.schemas import (
    DAY_KEYS,
    DISPATCH_PRICE,
    MARKET_DATASETS,
    OUTAGE_MEASURES,
    TRADING_PRICE,
    WEATHER_MEASURES,
    MarketDataset,
)
from gridpanel.sources.tables import read_table, read_typed_columns
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import materialize

# Measures shared by both price feeds are suffixed with _x (dispatch) or _y (trading) in the panel.
_SHARED_MEASURES = set(DISPATCH_PRICE.daily_measures) & set(
    TRADING_PRICE.daily_measures
)
_SUFFIXES = {DISPATCH_PRICE: "_x", TRADING_PRICE: "_y"}


def get_panel_column_names(dataset: MarketDataset) -> dict[str, str]:
    """Map each of a dataset's daily measures to its panel column name."""
    return {
        measure: (
            measure + _SUFFIXES[dataset] if measure in _SHARED_MEASURES else measure
        )
        for measure in dataset.daily_measures
    }


PANEL_MEASURES = (
    *WEATHER_MEASURES,
    *OUTAGE_MEASURES,
    *(
        name
        for dataset in MARKET_DATASETS
        for name in get_panel_column_names(dataset).values()
    ),
)


def master_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Build the full panel and write it as ``master_panel``.

    ``period`` filters only weather and outages; market rows outside it are retained.
    """
    panel = _join_daily_sources(
        spark, data_dir, period, PANEL_MEASURES, F.lit(True), all_rows=True
    )
    return OutputFolder(spark, output_dir).write("master_panel", panel)


def read_study_panel(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    measures: Sequence[str] = PANEL_MEASURES,
    all_rows: bool = True,
) -> DataFrame:
    """Read the panel filtered to ``period``, with only the requested measures.

    Sources with none of the requested measures still contribute rows, which affects lags and row
    counts. Set ``all_rows=False`` to skip reading those sources.
    """
    in_period = period.holds_time("settlementdate")
    panel = _join_daily_sources(spark, data_dir, period, measures, in_period, all_rows)
    return panel.filter(period.holds_date("obs_date"))


def read_stored_panel(location: Location) -> DataFrame:
    """Read the panel columns from Parquet or ``.csv`` files with headers, mapping NaN to null."""
    column_types = {"obs_date": "date", "regionid": "string"} | dict.fromkeys(
        PANEL_MEASURES, "double"
    )
    if any(name.lower().endswith(".csv") for name in location.names()):
        raw_df = read_typed_columns(location, column_types)
    else:
        raw_df = location.spark.read.parquet(location.pattern)
    key_exprs = (f"CAST({name} AS {column_types[name]}) AS {name}" for name in DAY_KEYS)
    measure_exprs = (
        f"nanvl(double({name}), NULL) AS {name}" for name in PANEL_MEASURES
    )
    panel = raw_df.selectExpr(*key_exprs, *measure_exprs).dropna(subset=list(DAY_KEYS))
    return panel.withColumn("outage_count", F.col("outage_count").cast("bigint"))


def _join_daily_sources(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    measures: Sequence[str],
    market_filter: Column,
    all_rows: bool,
) -> DataFrame:
    """Aggregate the required sources to small daily tables concurrently, then outer join them."""

    def read_daily_weather() -> DataFrame:
        return materialize(read_regional_weather(spark, data_dir, period))

    def read_daily_market(dataset: MarketDataset) -> DataFrame:
        aliases = {
            measure: alias
            for measure, alias in get_panel_column_names(dataset).items()
            if alias in measures
        }
        records = read_table(spark, data_dir, dataset.table).filter(market_filter)
        return materialize(
            compute_daily_means(records, list(aliases)).toDF(
                *DAY_KEYS, *aliases.values()
            )
        )

    readers = {
        WEATHER_MEASURES: read_daily_weather,
        OUTAGE_MEASURES: partial(read_daily_outages, spark, data_dir, period),
    }
    for dataset in MARKET_DATASETS:
        readers[tuple(get_panel_column_names(dataset).values())] = partial(
            read_daily_market, dataset
        )
    required_readers = (
        reader
        for columns, reader in readers.items()
        if all_rows or set(columns) & set(measures)
    )
    return full_outer_join(
        run_concurrently(spark, *required_readers), DAY_KEYS
    ).selectExpr(*DAY_KEYS, *measures)
