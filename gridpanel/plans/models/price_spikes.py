"""Predict price spike probability from demand relative to available supply."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.logistic import (
    INTERCEPT,
    fit_logistic,
    log_odds,
    read_weights,
    weights_table,
)
from gridpanel.plans.market.daily import INTERVAL_KEYS, read_prices_and_volumes
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import materialize

SPIKE_PRICE = 300.0
SCORE_FROM = date(2024, 1, 1)

# Increases with the demand/supply ratio and is 1 when they are equal. Unlike the raw ratio it is
# bounded, so a faulty supply reading cannot dominate the fit.
_LOAD_SQL = "2 * demand / (abs(demand) + supply)"

# Clamp log-odds to this range so that double-precision probabilities never round to exactly 0 or 1.
_LEAST_LOG_ODDS, _GREATEST_LOG_ODDS = -700.0, 36.0
_L2_PENALTY = 1e-4


def price_spike_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = SCORE_FROM,
    spike_price: float = SPIKE_PRICE,
) -> DataFrame:
    """Train on intervals before ``score_from`` and predict spike probabilities for the rest.

    The model is written to ``spike_model`` and read back for scoring.
    """
    intervals = materialize(
        read_prices_and_volumes(spark, data_dir, ["totaldemand", "availablegeneration"])
        .groupBy(*INTERVAL_KEYS)
        .agg(
            (F.max("rrp") > spike_price).alias("is_spike"),
            F.expr("avg(totaldemand) AS demand"),
            F.expr("avg(availablegeneration) AS supply"),
        )
        .filter("is_spike IS NOT NULL AND demand IS NOT NULL AND supply > 0")
        .withColumn("load", F.expr(_LOAD_SQL))
    )
    is_training = F.expr(f"settlementdate < TIMESTAMP_NTZ '{score_from}'")
    model = weights_table(spark, fit_spike_model(intervals.filter(is_training)))
    saved_model = OutputFolder(spark, output_dir).write("spike_model", model)
    return score_intervals(intervals.filter(~is_training), read_weights(saved_model))


def fit_spike_model(intervals: DataFrame) -> dict[str, float]:
    """Fit a logistic regression of ``is_spike`` on ``load``.

    If either is constant, fall back to an intercept-only model of the smoothed spike rate.
    """
    spike_count, non_spike_count, load_varies = intervals.selectExpr(
        "count_if(is_spike)", "count_if(NOT is_spike)", "min(load) < max(load)"
    ).first()
    if spike_count and non_spike_count and load_varies:
        return fit_logistic(intervals, ["load"], "is_spike", _L2_PENALTY)
    return {INTERCEPT: math.log((spike_count + 1) / (non_spike_count + 1))}


def score_intervals(intervals: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return the observed label and predicted spike probability for each interval."""
    clamped_log_odds = F.greatest(log_odds(weights), F.lit(_LEAST_LOG_ODDS))
    probability = 1 / (1 + F.exp(-F.least(clamped_log_odds, F.lit(_GREATEST_LOG_ODDS))))
    return intervals.select(
        *INTERVAL_KEYS, "is_spike", probability.alias("spike_probability")
    )
