"""End-to-end study pipeline, from raw files to the flagged panel and its statistics."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridpanel import __version__
from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.reshape import full_outer_join
from gridpanel.operators.similarity_join import NameIndex
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import cleaned_outages
from gridpanel.plans.outages.daily import region_days, aggregate_substation_spans
from gridpanel.plans.study import comparisons, correlations, overview
from gridpanel.plans.study.features import FLAGS, with_flags
from gridpanel.plans.study.panel import get_panel_column_names
from gridpanel.plans.substations.matching import map_substations, read_stations
from gridpanel.plans.weather.daily import regional_weather
from gridpanel.plans.weather.extremes import STUDY_THRESHOLDS, ExtremeWeatherThresholds
from gridpanel.plans.weather.quality import rejected_cities
from gridpanel.schemas import (
    DAY_KEYS,
    MARKET_DATASETS,
    OUTAGE_MEASURES,
    WEATHER_MEASURES,
    MarketDataset,
)
from gridpanel.sources.landing import (
    RAW_FILE_PATTERNS,
    TOP_LEVEL_FILE_PATTERNS,
    WEATHER_FILE_PATTERNS,
    get_file_patterns,
    read_lines,
)
from gridpanel.sources.outage_reports import parse_outage_reports
from gridpanel.sources.reports import is_record, read_market_days
from gridpanel.sources.tables import read_table
from gridpanel.sources.weather_files import parse_weather_files
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import scratch_scope
from gridpanel.storage.stages import StageCache, compute_fingerprint

LineReader = Callable[..., DataFrame]

MAIN_MEASURES = (*WEATHER_MEASURES, *OUTAGE_MEASURES, "rrp_x", "rrp_y", "totaldemand")

STATISTICS = {
    "box_plots": comparisons.compute_all_box_stats,
    "outage_ttests": comparisons.run_outage_ttests,
    "weather_correlations": correlations.compute_weather_correlations,
    "correlations_by_season": correlations.correlations_by_season,
    "earlier_weather_correlations": correlations.compute_lagged_weather_correlations,
    "earlier_outage_correlations": correlations.compute_lagged_outage_correlations,
    "outages_by_rainfall": correlations.aggregate_outages_by_rainfall,
    "monthly_trends": overview.monthly_trends,
    "panel_profile": overview.profile_columns,
    "panel_missingness": overview.summarize_panel_nulls,
}

_INPUT_PATTERNS = (
    *RAW_FILE_PATTERNS,
    "landed_lines.*",
    "substation_gazetteer.*",
    "market_regions.*",
)


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    extremes: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
) -> DataFrame:
    """Run the study from raw files and return the main measures and flags per date and region.

    Writes the five daily tables, the substation mapping, the skipped file and city reports, the
    unfiltered ``master_panel``, the ``flagged_panel`` and one table per ``STATISTICS`` entry.
    Reruns into the same directory reuse completed tables unless the inputs or settings change.
    """
    input_fingerprint = compute_fingerprint(Location(spark, data_dir), _INPUT_PATTERNS)
    stages = StageCache(
        OutputFolder(spark, output_dir),
        f"{__version__} {input_fingerprint} {period} {extremes}",
    )
    with scratch_scope():
        panel = stages.table(
            "master_panel", partial(_build_panel, stages, spark, data_dir, period)
        )
        in_period_df = panel.filter(period.holds_date("obs_date"))
        flagged = stages.table(
            "flagged_panel", partial(with_flags, in_period_df, extremes)
        )
        builders = {name: partial(build, flagged) for name, build in STATISTICS.items()}
        run_concurrently(
            spark, *(partial(stages.table, *builder) for builder in builders.items())
        )
    return flagged.selectExpr(*DAY_KEYS, *MAIN_MEASURES, *FLAGS)


def _build_panel(
    stages: StageCache, spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    line_reader = partial(read_lines, spark, data_dir)
    daily_dfs = run_concurrently(
        spark,
        partial(
            _build_daily_weather,
            stages,
            line_reader,
            read_table(spark, data_dir, "market_regions"),
            period,
        ),
        partial(
            _build_daily_outages,
            stages,
            line_reader,
            read_stations(spark, data_dir),
            period,
        ),
        *(
            partial(_build_daily_market, stages, line_reader, dataset)
            for dataset in MARKET_DATASETS
        ),
    )
    return full_outer_join(daily_dfs, DAY_KEYS)


def _build_daily_weather(
    stages: StageCache, lines: LineReader, regions: DataFrame, period: Period
) -> DataFrame:
    observations = stages.table(
        "weather_observations",
        lambda: parse_weather_files(lines(WEATHER_FILE_PATTERNS)),
    )
    stages.report("dropped_cities", lambda: rejected_cities(observations))
    return stages.table(
        "daily_weather", lambda: regional_weather(observations, regions, period)
    )


def _build_daily_outages(
    stages: StageCache, lines: LineReader, stations: NameIndex, period: Period
) -> DataFrame:
    def build_cleaned_outages() -> DataFrame:
        return cleaned_outages(
            parse_outage_reports(lines(TOP_LEVEL_FILE_PATTERNS)), period
        )

    outages = stages.table("cleaned_outages", build_cleaned_outages)
    mapping = stages.table(
        "substation_mapping", lambda: map_substations(outages, stations)
    )
    return stages.table(
        "daily_outages",
        lambda: region_days(aggregate_substation_spans(outages), mapping),
    )


def _build_daily_market(
    stages: StageCache, lines: LineReader, dataset: MarketDataset
) -> DataFrame:
    def build_daily_means() -> DataFrame:
        daily_df, skipped_files = read_market_days(
            lines(get_file_patterns(dataset), is_record("I")), dataset
        )
        stages.report(f"skipped_{dataset.table}_files", lambda: skipped_files)
        return daily_df

    return stages.table(f"daily_{dataset.table}", build_daily_means).withColumnsRenamed(
        get_panel_column_names(dataset)
    )
