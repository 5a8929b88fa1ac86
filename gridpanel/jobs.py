"""Job registry. Each job is called as ``job(spark, data_dir)`` and returns a DataFrame."""

from gridpanel.plans.ingest.archives import (
    audit_extracted_reports,
    extract_archives,
    missing_archive_months,
    read_zipped_reports,
)
from gridpanel.plans.ingest.downloads import sort_downloads
from gridpanel.plans.ingest.load import load_raw_files
from gridpanel.plans.ingest.market_reports import (
    dispatch_price_daily,
    merge_dispatch_reports,
    quarantine_reports,
    region_summary_daily,
    report_schema_drift,
    trading_price_daily,
)
from gridpanel.plans.ingest.other_reports import (
    outage_status_codes,
    read_outage_reports,
    read_weather_files,
)
from gridpanel.plans.market.interval_panel import interval_panel
from gridpanel.plans.market.prices import (
    approx_price_quantiles,
    interval_price_profile,
    interval_price_volatility,
    price_demand_correlation,
    price_spike_episodes,
    reserve_price_correlation,
)
from gridpanel.plans.market.quality import (
    dispatch_trading_reconciliation,
    market_month_coverage,
)
from gridpanel.plans.market.separation import regional_price_separation
from gridpanel.plans.market.turnover import market_turnover
from gridpanel.plans.models.learned_match import learned_substation_match
from gridpanel.plans.models.price_spikes import price_spike_classifier
from gridpanel.plans.models.regressions import (
    demand_temperature_model,
    outage_weather_regression,
)
from gridpanel.plans.models.weather_regimes import weather_regime_clusters
from gridpanel.plans.outages.activity import (
    approx_distinct_outages,
    outage_duration_boxes,
    outage_resubmission_chains,
    outage_status_summary,
    peak_concurrent_outages,
    substation_daily_downtime,
)
from gridpanel.plans.outages.cleaning import clean_outages, outage_csv_export
from gridpanel.plans.outages.daily import enrich_outages, outage_days, outages_daily
from gridpanel.plans.outages.impact import (
    price_during_outages,
    substation_weather_sensitivity,
)
from gridpanel.plans.outages.punctuality import outage_plan_vs_actual
from gridpanel.plans.study.comparisons import (
    demand_by_outage_day,
    extreme_weather_boxes,
    extreme_weather_ttest,
    price_by_outage_day,
    price_by_outage_severity,
    volatility_by_outage_day,
)
from gridpanel.plans.study.correlations import (
    lagged_weather_correlation,
    outage_price_lag_correlation,
    rainfall_bin_outages,
    rainfall_outage_points,
    seasonal_correlation,
    weather_outage_correlation,
)
from gridpanel.plans.study.events import weather_event_study
from gridpanel.plans.study.export import export_study_tables
from gridpanel.plans.study.features import extreme_weather_flags, panel_lag_features
from gridpanel.plans.study.handover import join_daily_tables
from gridpanel.plans.study.overview import (
    daily_outage_matrix,
    monthly_region_trends,
    panel_missingness,
    panel_profile,
)
from gridpanel.plans.study.panel import master_panel
from gridpanel.plans.study.run import run_study
from gridpanel.plans.study.stored_panel import analyse_panel, analyse_stored_panel
from gridpanel.plans.substations.codes import substation_alias_groups, substation_list
from gridpanel.plans.substations.corrections import apply_mapping_corrections
from gridpanel.plans.substations.gazetteer import load_gazetteer
from gridpanel.plans.substations.matching import (
    approx_substation_match,
    region_match_exposure,
    substation_match_edit_distance,
    substation_match_review,
    substation_region_mapping,
)
from gridpanel.plans.weather.daily import weather_daily
from gridpanel.plans.weather.extremes import city_heatwave_spells, city_heavy_rain_days
from gridpanel.plans.weather.quality import validate_weather_cities, weather_gap_report
from gridpanel.streaming.archives import stream_ingest_archives
from gridpanel.streaming.daily_outages import stream_daily_outages
from gridpanel.streaming.daily_prices import stream_daily_prices
from gridpanel.streaming.heatwaves import stream_heatwave_alerts
from gridpanel.streaming.price_demand import stream_price_demand_join
from gridpanel.streaming.report_folder import sync_market_reports
from gridpanel.streaming.upserts import upsert_daily_demand, upsert_outage_versions

__all__ = sorted(name for name in dir() if not name.startswith("_"))
