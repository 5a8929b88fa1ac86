"""Export the study tables as CSV with headers, with control totals from the written files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.reshape import (
    create_literal_df,
    full_outer_join,
    union_by_name,
)
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.ingest.market_reports import MERGED_ORDER
from gridpanel.plans.market.daily import compute_daily_means
from gridpanel.plans.outages.cleaning import cleaned_outages
from gridpanel.plans.outages.daily import (
    region_days,
    aggregate_substation_spans,
    with_regions,
)
from gridpanel.plans.study.features import with_flags
from gridpanel.plans.study.panel import get_panel_column_names
from gridpanel.plans.substations.matching import map_substations, read_stations
from gridpanel.plans.weather.daily import city_weather, with_region
from gridpanel.plans.weather.extremes import STUDY_THRESHOLDS, ExtremeWeatherThresholds
from gridpanel.plans.weather.quality import rejected_cities
from gridpanel.schemas import (
    DAY_KEYS,
    DISPATCH_PRICE,
    REGION_SUMMARY,
    TRADING_PRICE,
    MarketDataset,
)
from gridpanel.sources.landing import (
    TOP_LEVEL_FILE_PATTERNS,
    WEATHER_FILE_PATTERNS,
    get_file_patterns,
    read_lines,
)
from gridpanel.sources.outage_reports import parse_outage_reports
from gridpanel.sources.reports import read_market_reports
from gridpanel.sources.tables import read_table
from gridpanel.sources.weather_files import parse_weather_files
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import Lookup, materialize, scratch_scope

Tables = dict[str, DataFrame]

_MERGED_TABLES = {
    DISPATCH_PRICE: "dispatch_merged",
    TRADING_PRICE: "trading_merged",
    REGION_SUMMARY: "summary_merged",
}

# Control total SQL templates by data type. Numeric and boolean columns use the absolute value.
_CONTROL_TOTAL_EXPRS = {
    "string": "octet_length({})",
    "date": "unix_date({}) * 86400D",
    "timestamp_ntz": "bigint({} - TIMESTAMP_NTZ '1970-01-01')",
}


def export_study_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    extremes: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
) -> DataFrame:
    """Build the thirteen study tables from raw files, write them as CSV and return control totals.

    Each table has its own directory, and ``weather_daily`` has one per city. Skipped files and
    dropped cities are reported alongside them. Totals are computed by reading the output back, so
    downstream consumers can reconcile against them.
    """
    out = OutputFolder(spark, output_dir)
    with scratch_scope():
        sources = run_concurrently(
            spark,
            partial(_export_weather, spark, data_dir, out, period),
            partial(_export_outages, spark, data_dir, out, period),
            *(
                partial(_export_market, spark, data_dir, out, dataset)
                for dataset in _MERGED_TABLES
            ),
        )
        tables = {name: df for source in sources for name, df in source.items()}
        market_dfs = (
            tables[f"{dataset.table}_daily"].withColumnsRenamed(
                get_panel_column_names(dataset)
            )
            for dataset in _MERGED_TABLES
        )
        daily_dfs = [tables["regional_weather"], tables["outages_daily"], *market_dfs]
        tables["master_panel"] = out.write_csv(
            "master_panel", full_outer_join(daily_dfs, DAY_KEYS)
        )
        flagged = with_flags(
            tables["master_panel"].filter(period.holds_date("obs_date")), extremes
        )
        tables["flagged_panel"] = out.write_csv(
            "flagged_panel", flagged, ["regionid", "obs_date"]
        )
    return compute_control_totals(tables)


def compute_control_totals(tables: Tables) -> DataFrame:
    """Compute the row count, non-null count and control total for each column of each table.

    The control total detects changed values. It sums absolute values for numbers, byte lengths for
    strings, true values for booleans, and epoch seconds for dates and timestamps.
    """
    keys = ["table_name", "place"]

    def unpivot_amounts(name: str, df: DataFrame) -> DataFrame:
        amount_exprs = (
            F.expr(
                _CONTROL_TOTAL_EXPRS.get(dtype, "abs(double({}))").format(column)
            ).cast("double")
            for column, dtype in df.dtypes
        )
        return df.select(F.lit(name), F.posexplode(F.array(*amount_exprs))).toDF(
            *keys, "amount"
        )

    totals_df = (
        union_by_name(unpivot_amounts(*item) for item in tables.items())
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(amount) AS value_count"),
            F.expr("sum(amount) AS control_total"),
        )
    )
    columns_df = create_literal_df(
        totals_df.sparkSession,
        (
            (name, *column)
            for name, df in tables.items()
            for column in enumerate(df.columns)
        ),
        "table_name string, place int, column_name string",
    )
    return columns_df.join(totals_df, keys, "left").drop("place").fillna(0)


def _export_market(
    spark: SparkSession, data_dir: str, out: OutputFolder, dataset: MarketDataset
) -> Tables:
    lines = read_lines(spark, data_dir, get_file_patterns(dataset))
    records, skipped_files = read_market_reports(lines, dataset, dataset.measures)
    out.report(f"skipped_{dataset.table}_files", skipped_files)
    merged_name = _MERGED_TABLES[dataset]
    daily_name = f"{dataset.table}_daily"
    return {
        merged_name: out.write_csv(
            merged_name, records.drop("file_path", "line_no"), MERGED_ORDER
        ),
        daily_name: out.write_csv(
            daily_name, compute_daily_means(records, dataset.daily_measures)
        ),
    }


def _export_weather(
    spark: SparkSession, data_dir: str, out: OutputFolder, period: Period
) -> Tables:
    observations = materialize(
        parse_weather_files(read_lines(spark, data_dir, WEATHER_FILE_PATTERNS))
    )
    out.report("dropped_cities", rejected_cities(observations))
    regions = read_table(spark, data_dir, "market_regions")
    city_df = materialize(with_region(city_weather(observations, period), regions))
    regional_df = city_df.filter("regionid IS NOT NULL").drop("city")
    return {
        "weather_daily": out.write_csv_per_value(
            "weather_daily", city_df, "series", F.col("city")
        ),
        "regional_weather": out.write_csv("regional_weather", regional_df),
    }


def _export_outages(
    spark: SparkSession, data_dir: str, out: OutputFolder, period: Period
) -> Tables:
    records = parse_outage_reports(read_lines(spark, data_dir, TOP_LEVEL_FILE_PATTERNS))
    outages = materialize(cleaned_outages(records, period))
    mapping = Lookup(map_substations(outages, read_stations(spark, data_dir)))
    daily_df = region_days(aggregate_substation_spans(outages), mapping.join_side)
    return {
        "substation_region_mapping": out.write_csv(
            "substation_region_mapping", mapping.rows
        ),
        "enrich_outages": out.write_csv(
            "enrich_outages", with_regions(outages, mapping)
        ),
        "outages_daily": out.write_csv("outages_daily", daily_df, DAY_KEYS),
    }
