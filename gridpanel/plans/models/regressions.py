"""Linear models per region: outages on recent weather, and demand on temperature and calendar."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import day_fraction, day_of
from gridpanel.operators.regression import fit_least_squares
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.market.daily import select_valid_records
from gridpanel.plans.study.features import (
    LAGGED_WEATHER,
    RAIN_AND_HEAT,
    with_weather_lags,
)
from gridpanel.plans.study.panel import read_study_panel
from gridpanel.plans.weather.daily import read_regional_weather
from gridpanel.schemas import DAY_KEYS
from gridpanel.sources.tables import read_table
from gridpanel.storage.scratch import Lookup

# Demand model predictors, derived from the daily maximum temperature and the interval timestamp.
DEMAND_TERMS = {
    "temp": "maxtemp",
    "temp2": "maxtemp * maxtemp",
    "weekend": "double(weekday(obs_date) >= 5)",
    "sin": "sin(2 * pi() * day_fraction)",
    "cos": "cos(2 * pi() * day_fraction)",
}


def outage_weather_regression(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Regress each region's daily outage count on four days of rainfall and temperature.

    Excludes days without outages and regions without a unique least-squares solution.
    """
    panel = read_study_panel(spark, data_dir, period, (*RAIN_AND_HEAT, "outage_count"))
    predictors = (*RAIN_AND_HEAT, *LAGGED_WEATHER)
    models = fit_least_squares(
        with_weather_lags(panel), ["regionid"], predictors, "outage_count"
    )
    terms = F.map_from_arrays(F.lit(["intercept", *predictors]), "coefficients")
    return models.select(
        "regionid", F.explode(terms).alias("term", "coefficient"), "n", "r_squared"
    )


def demand_temperature_model(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Regress demand on ``DEMAND_TERMS`` per region, holding out the last year for testing."""
    test_start = date(period.last.year, 1, 1)
    if test_start <= period.first:
        raise ValueError(
            "the period must start before its last year, which is kept for testing"
        )
    train_period = Period(period.first, test_start - timedelta(days=1))
    test_period = Period(test_start, period.last)
    weather = read_regional_weather(spark, data_dir, period)
    records = with_demand_terms(read_table(spark, data_dir, "region_summary"), weather)
    models = Lookup(
        fit_demand_models(records.filter(train_period.holds_time("settlementdate")))
    )
    metrics = evaluate_demand_models(
        records.filter(test_period.holds_time("settlementdate")), models.join_side
    )
    return models.rows.join(metrics, "regionid", "left").fillna({"test_count": 0})


def with_demand_terms(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the ``DEMAND_TERMS`` columns, dropping records with missing demand or temperature."""
    temperatures = Lookup(weather.select(*DAY_KEYS, "maxtemp").dropna())
    calendar_columns = {
        "obs_date": day_of("settlementdate"),
        "day_fraction": day_fraction("settlementdate"),
    }
    return (
        select_valid_records(records, ["totaldemand"])
        .filter("totaldemand IS NOT NULL")
        .withColumns(calendar_columns)
        .join(temperatures.join_side, list(DAY_KEYS))
        .withColumns({term: F.expr(expr) for term, expr in DEMAND_TERMS.items()})
    )


def fit_demand_models(records: DataFrame) -> DataFrame:
    """Fit a model per region, returning ``intercept``, ``b_<term>`` slopes and ``train_count``."""
    return fit_least_squares(
        records, ["regionid"], list(DEMAND_TERMS), "totaldemand"
    ).selectExpr(
        "regionid",
        "coefficients[0] AS intercept",
        *(
            f"coefficients[{i}] AS b_{term}"
            for i, term in enumerate(DEMAND_TERMS, start=1)
        ),
        "n AS train_count",
    )


def evaluate_demand_models(records: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the test record count and root mean squared error for each region."""
    predicted = F.col("intercept") + sum(
        F.col(f"b_{term}") * F.col(term) for term in DEMAND_TERMS
    )
    rmse = F.sqrt(F.avg((F.col("totaldemand") - predicted) ** 2))
    by_region = records.join(models, "regionid").groupBy("regionid")
    return by_region.agg(F.count("*").alias("test_count"), rmse.alias("test_rmse"))
