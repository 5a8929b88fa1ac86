"""Input table schemas and the measure columns of the three market datasets."""

from __future__ import annotations

from dataclasses import dataclass

# The eight reserve services, which raise or lower grid frequency with different response times.
RESERVE_SERVICES = (
    "raise6sec",
    "raise60sec",
    "raise5min",
    "raisereg",
    "lower6sec",
    "lower60sec",
    "lower5min",
    "lowerreg",
)

# Energy and reserve prices, after (rrp) and before (rop) the market's cap and floor.
_PRICES = (
    "rrp",
    "rop",
    "raise6secrrp",
    "raise6secrop",
    "raise60secrrp",
    "raise60secrop",
    "raise5minrrp",
    "raise5minrop",
    "raiseregrrp",
    "raiseregrop",
    "lower6secrrp",
    "lower6secrop",
    "lower60secrrp",
    "lower60secrop",
    "lower5minrrp",
    "lower5minrop",
    "lowerregrrp",
    "lowerregrop",
)

# Prices before administered limits, and their running totals.
_UNADMINISTERED_PRICES = (
    "pre_ap_energy_price",
    "pre_ap_raise6_price",
    "pre_ap_raise60_price",
    "pre_ap_raise5min_price",
    "pre_ap_raisereg_price",
    "pre_ap_lower6_price",
    "pre_ap_lower60_price",
    "pre_ap_lower5min_price",
    "pre_ap_lowerreg_price",
    "cumul_pre_ap_energy_price",
    "cumul_pre_ap_raise6_price",
    "cumul_pre_ap_raise60_price",
    "cumul_pre_ap_raise5min_price",
    "cumul_pre_ap_raisereg_price",
    "cumul_pre_ap_lower6_price",
    "cumul_pre_ap_lower60_price",
    "cumul_pre_ap_lower5min_price",
    "cumul_pre_ap_lowerreg_price",
)

# Demand, supply and reserve volumes, in MW.
_VOLUMES = (
    "totaldemand",
    "availablegeneration",
    "demandforecast",
    "dispatchablegeneration",
    "dispatchableload",
    "initialsupply",
    "clearedsupply",
    "demand_and_nonschedgen",
    "totalintermittentgeneration",
    "aggregatedispatcherror",
    "raise6seclocaldispatch",
    "raise6secactualavailability",
    "raise60seclocaldispatch",
    "raise60secactualavailability",
    "raise5minlocaldispatch",
    "raise5minactualavailability",
    "raisereglocaldispatch",
    "raiseregactualavailability",
    "lower6seclocaldispatch",
    "lower6secactualavailability",
    "lower60seclocaldispatch",
    "lower60secactualavailability",
    "lower5minlocaldispatch",
    "lower5minactualavailability",
    "lowerreglocaldispatch",
    "lowerregactualavailability",
)


@dataclass(frozen=True)
class MarketDataset:
    """A market report type, with one row per region, interval and pricing run.

    ``name`` is the dataset's landing folder and its label in archive names; ``table`` is its
    target table. The one-second reserve markets were introduced later, so their measures are kept
    per interval but excluded from the daily tables. With ``strict_times``, a single unparseable
    settlement timestamp rejects the whole file.
    """

    name: str
    table: str
    daily_measures: tuple[str, ...]
    one_second_measures: tuple[str, ...] = ()
    strict_times: bool = False

    @property
    def measures(self) -> tuple[str, ...]:
        return self.daily_measures + self.one_second_measures

    @property
    def main_measure(self) -> str:
        return self.daily_measures[0]


DISPATCH_PRICE = MarketDataset(
    "DISPATCHPRICE",
    "dispatch_price",
    _PRICES + _UNADMINISTERED_PRICES,
    (
        "raise1secrrp",
        "raise1secrop",
        "pre_ap_raise1_price",
        "cumul_pre_ap_raise1_price",
        "cumul_pre_ap_lower1_price",
    ),
)
TRADING_PRICE = MarketDataset(
    "TRADINGPRICE",
    "trading_price",
    _PRICES,
    ("raise1secrrp", "raise1secrop", "lower1secrrp", "lower1secrop"),
    strict_times=True,
)
REGION_SUMMARY = MarketDataset("DISPATCHREGIONSUM", "region_summary", _VOLUMES)
MARKET_DATASETS = (DISPATCH_PRICE, TRADING_PRICE, REGION_SUMMARY)

WEATHER_FOLDER = "weather"
WEATHER_MEASURES = ("mintemp", "maxtemp", "rainfall")
OUTAGE_MEASURES = ("outage_count", "total_duration_minutes")
DAY_KEYS = ("obs_date", "regionid")

# Outage record fields, in the column order of the source report.
OUTAGE_FIELDS = {
    "outageid": "bigint",
    "substationid": "string",
    "equipmenttype": "string",
    "equipmentid": "string",
    "starttime": "string",
    "endtime": "string",
    "submitteddate": "string",
    "outagestatuscode": "string",
    "submitreason": "string",
    "resubmitoutageid": "bigint",
    "recalltimeday": "int",
    "recalltimenight": "int",
    "lastchanged": "string",
    "reason": "string",
    "issecondary": "int",
    "actual_starttime": "string",
    "actual_endtime": "string",
    "companyrefcode": "string",
    "elementid": "bigint",
}

_PRICING_RUN_FIELDS = {
    "settlementdate": "timestamp_ntz",
    "regionid": "string",
    "runno": "bigint",
    "lastchanged": "timestamp_ntz",
}
_DISPATCH_RUN_FIELDS = _PRICING_RUN_FIELDS | {"intervention": "int"}

TABLES = {
    "outage_detail": OUTAGE_FIELDS,
    "dispatch_price": _DISPATCH_RUN_FIELDS
    | dict.fromkeys(DISPATCH_PRICE.measures, "double"),
    "trading_price": _PRICING_RUN_FIELDS
    | dict.fromkeys(TRADING_PRICE.measures, "double"),
    "region_summary": _DISPATCH_RUN_FIELDS
    | dict.fromkeys(REGION_SUMMARY.measures, "double"),
    "weather_readings": {
        "file_name": "string",
        "line_no": "bigint",
        "site_no": "bigint",
        "obs_year": "int",
        "obs_month": "int",
        "obs_day": "int",
        "reading": "double",
        "quality": "string",
    },
    "landed_lines": {"file_path": "string", "line_no": "bigint", "line_text": "string"},
    "report_archives": {
        "archive_name": "string",
        "landed_at": "timestamp_ntz",
        "zip_bytes": "binary",
    },
    "market_regions": {"regionid": "string", "city": "string", "state_name": "string"},
    "substation_gazetteer": {
        "station_no": "bigint",
        "station_name": "string",
        "state_name": "string",
        "voltage_kv": "int",
    },
    "checked_substations": {
        "substationid": "string",
        "station_no": "bigint",
        "is_holdout": "boolean",
    },
}


def get_schema_ddl(table: str, *columns: str) -> str:
    """Return the DDL schema of an input table, optionally limited to ``columns``."""
    column_types = TABLES[table]
    return ", ".join(f"{name} {column_types[name]}" for name in columns or column_types)
