"""Compute all study statistics from a saved panel, without reading its source tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gridpanel.operators.parallel import run_concurrently
from gridpanel.operators.reshape import unpivot_columns, union_by_name
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.study import comparisons, correlations, overview
from gridpanel.plans.study.features import with_flags
from gridpanel.plans.study.panel import master_panel, read_stored_panel
from gridpanel.plans.weather.extremes import STUDY_THRESHOLDS, ExtremeWeatherThresholds
from gridpanel.schemas import DAY_KEYS
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import OutputFolder, resolve_output_location


class Analysis(NamedTuple):
    """A transformation of the flagged panel and the key columns of its result."""

    compute: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]


_PAIR_KEYS = ("col_a", "col_b")

# Each analysis is named after the job that computes it from the source tables.
ANALYSES = {
    "panel_profile": Analysis(overview.profile_columns, ("column_name",)),
    "panel_missingness": Analysis(
        overview.summarize_panel_nulls, ("column_name", "regionid", "month_label")
    ),
    "daily_outage_matrix": Analysis(
        overview.pivot_outages_by_region, ("measure", "obs_date")
    ),
    "monthly_region_trends": Analysis(
        overview.monthly_trends, ("month_label", "regionid")
    ),
    "weather_outage_correlation": Analysis(
        correlations.compute_weather_correlations, _PAIR_KEYS
    ),
    "seasonal_correlation": Analysis(
        correlations.correlations_by_season, ("season", *_PAIR_KEYS)
    ),
    "lagged_weather_correlation": Analysis(
        correlations.compute_lagged_weather_correlations, _PAIR_KEYS
    ),
    "outage_price_lag_correlation": Analysis(
        correlations.compute_lagged_outage_correlations, ("regionid", "lag_rows")
    ),
    "rainfall_outage_points": Analysis(correlations.select_rainfall_points, DAY_KEYS),
    "rainfall_bin_outages": Analysis(
        correlations.aggregate_outages_by_rainfall, ("bin_no",)
    ),
    "extreme_weather_boxes": Analysis(
        comparisons.compute_outage_box_stats, ("measure", "extreme_weather")
    ),
    "extreme_weather_ttest": Analysis(comparisons.run_outage_ttests, ("measure",)),
    "price_by_outage_day": Analysis(
        comparisons.compute_price_box_stats, ("outage_day",)
    ),
    "price_by_outage_severity": Analysis(
        comparisons.compute_severity_box_stats, ("high_duration_day",)
    ),
    "demand_by_outage_day": Analysis(
        comparisons.compute_demand_box_stats, ("outage_day",)
    ),
    "volatility_by_outage_day": Analysis(
        comparisons.compute_volatility_box_stats, ("outage_day",)
    ),
}


def analyse_stored_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    extremes: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
) -> DataFrame:
    """Build and write ``master_panel`` once, then run ``analyse_panel`` on the stored table."""
    output_location = resolve_output_location(spark, output_dir)
    master_panel(spark, data_dir, output_location.path, period)
    return analyse_panel(
        spark,
        (output_location / "master_panel").path,
        output_location.path,
        period,
        extremes,
    )


def analyse_panel(
    spark: SparkSession,
    panel_path: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    extremes: ExtremeWeatherThresholds = STUDY_THRESHOLDS,
) -> DataFrame:
    """Run every analysis on a saved, possibly edited panel (Parquet or CSV with a header).

    Writes ``flagged_panel`` and one table per analysis. Returns all numeric results in long format,
    ``(analysis, row_key, statistic, stat_value)``, with each row's key values joined by ``|``.
    """
    out = OutputFolder(spark, output_dir)
    source = Location(spark, panel_path)
    for name in ("flagged_panel", *ANALYSES):
        if f"{source.uri()}/".startswith(f"{(out.location / name).uri()}/"):
            raise ValueError(
                f"writing {name} would replace the panel; use another output folder"
            )
    panel = read_stored_panel(source).filter(period.holds_date("obs_date"))
    flagged = out.write("flagged_panel", with_flags(panel, extremes))

    def run_analysis(name: str, analysis: Analysis) -> DataFrame:
        table = out.write(name, analysis.compute(flagged))
        numeric_columns = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, NumericType)
        ]
        row_key = F.concat_ws(
            "|", *(F.col(column).cast("string") for column in analysis.key)
        )
        stat_columns = [
            column for column in numeric_columns if column not in analysis.key
        ]
        unpivoted = unpivot_columns(
            table.withColumn("row_key", row_key), ["row_key"], stat_columns
        )
        return unpivoted.selectExpr(
            f"'{name}' AS analysis",
            "row_key",
            "measure AS statistic",
            "value AS stat_value",
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(run_analysis, *item) for item in ANALYSES.items())
        )
    )
