"""Build the panel from externally produced daily tables, supplied as CSV with headers."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.reshape import full_outer_join, union_tagged
from gridpanel.plans.study.panel import PANEL_MEASURES, get_panel_column_names
from gridpanel.schemas import (
    DAY_KEYS,
    MARKET_DATASETS,
    OUTAGE_MEASURES,
    WEATHER_MEASURES,
)
from gridpanel.sources.tables import read_typed_columns
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import materialize

_ABSOLUTE_PATH_PATTERN = re.compile(r"/|\w+:/")
_KEY_TYPES = {"date": "date", "regionid": "string"}
_MAIN_MEASURES = (*WEATHER_MEASURES, *OUTAGE_MEASURES, "rrp_x", "rrp_y", "totaldemand")


@dataclass(frozen=True)
class DailyTablePaths:
    """Paths to the five daily tables. Each may be a file or a directory of files."""

    weather: str = "weather_daily.csv"
    outages: str = "outages_daily.csv"
    dispatch_price: str = "dispatch_price_daily.csv"
    trading_price: str = "trading_price_daily.csv"
    region_summary: str = "region_summary_daily.csv"


DEFAULT_TABLE_PATHS = DailyTablePaths()


def join_daily_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: DailyTablePaths = DEFAULT_TABLE_PATHS,
) -> DataFrame:
    """Build the panel from five daily CSV tables, resolving relative paths against ``data_dir``.

    See ``panel_from_csv``.
    """
    paths = (
        path if _ABSOLUTE_PATH_PATTERN.match(path) else f"{data_dir}/{path}"
        for path in astuple(tables)
    )
    return panel_from_csv(spark, DailyTablePaths(*paths), output_dir)


def panel_from_csv(
    spark: SparkSession, tables: DailyTablePaths, output_dir: str | None = None
) -> DataFrame:
    """Outer join the tables, write ``master_panel`` and return main measures with control totals.

    Columns are matched by header, ignoring case and order, and extra columns are ignored. Each
    table must have a unique (``Date``, ``RegionID``) key. Rows with a null in either are dropped.
    Missing, empty or NaN measures become null. No period filter is applied.

    For reconciliation, ``source_count`` is the number of tables containing the row's key,
    ``value_count`` the number of non-null values across all panel measures, and ``control_total``
    the sum of their absolute values.
    """
    column_mappings = {
        "weather": {name: name for name in WEATHER_MEASURES},
        "outages": {name: name for name in OUTAGE_MEASURES},
        **{
            dataset.table: get_panel_column_names(dataset)
            for dataset in MARKET_DATASETS
        },
    }
    readers = (
        partial(_read_daily_table, Location(spark, getattr(tables, table)), names)
        for table, names in column_mappings.items()
    )
    daily_dfs = dict(zip(column_mappings, run_concurrently(spark, *readers)))
    keys_df = union_tagged(
        {table: df.select(*DAY_KEYS) for table, df in daily_dfs.items()}, "table"
    )
    if (
        duplicate := keys_df.groupBy(*keys_df.columns)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"the {duplicate.table} table repeats {duplicate.regionid} on {duplicate.obs_date}"
        )
    joined_df = full_outer_join(list(daily_dfs.values()), DAY_KEYS)
    panel = OutputFolder(spark, output_dir).write("master_panel", joined_df)
    return (
        panel.join(keys_df.groupBy(*DAY_KEYS).count(), list(DAY_KEYS))
        .withColumn("known", F.array_compact(F.array(*PANEL_MEASURES)))
        .selectExpr(
            *DAY_KEYS,
            *_MAIN_MEASURES,
            "int(count) AS source_count",
            "size(known) AS value_count",
            "aggregate(known, 0D, (total, value) -> total + abs(value)) AS control_total",
        )
    )


def _read_daily_table(location: Location, names: Mapping[str, str]) -> DataFrame:
    """Read measures and rename them to their panel columns. Outage headers may omit underscores."""
    header_aliases = {
        measure: (
            [measure, measure.replace("_", "")]
            if measure in OUTAGE_MEASURES
            else [measure]
        )
        for measure in names
    }
    measure_types = {
        header: "double" for headers in header_aliases.values() for header in headers
    }
    raw_df = read_typed_columns(
        location, _KEY_TYPES | measure_types, optional=measure_types
    )

    def build_measure_expr(measure: str) -> str:
        dtype = "bigint" if measure == "outage_count" else "double"
        return f"{dtype}(nanvl(coalesce({', '.join(header_aliases[measure])}), NULL)) AS {names[measure]}"

    daily_df = materialize(
        raw_df.selectExpr(
            "date AS obs_date", "regionid", *map(build_measure_expr, names)
        )
    )
    return daily_df.dropna(subset=list(DAY_KEYS))
