"""Daily weather regimes, derived by clustering across all cities instead of fixed thresholds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.reshape import create_literal_df
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.weather.daily import city_weather
from gridpanel.sources.weather_files import read_observations
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import materialize

# Rainfall is log-transformed so that a few extreme storms do not each form their own cluster.
CLUSTER_FEATURES = ("maxtemp", "mintemp", "log1p(greatest(rainfall, 0))")

_MODEL_SCHEMA = (
    "means array<double>, scales array<double>, centres array<array<double>>"
)


class RegimeModel(NamedTuple):
    """Feature scaling parameters and standardized centroids, ordered from coolest to hottest."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]


def weather_regime_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    regimes: int = 4,
) -> DataFrame:
    """Assign each city-day with complete data to a regime, numbered from coolest to hottest.

    Writes the scaling parameters and centroids to the single-row table ``regime_model``.
    """
    daily_weather = materialize(
        city_weather(read_observations(spark, data_dir), period).dropna()
    )
    model = fit_regimes(daily_weather, regimes)
    model_df = create_literal_df(spark, [model], _MODEL_SCHEMA)
    OutputFolder(spark, output_dir).write("regime_model", model_df)
    return daily_weather.select(
        "city", "obs_date", predict_regime(model).alias("regime")
    )


def fit_regimes(daily_weather: DataFrame, num_regimes: int) -> RegimeModel:
    """Standardize the ``CLUSTER_FEATURES`` of materialized daily weather and fit k-means."""
    scale_exprs = (
        f"IF(min({c}) < max({c}), try_divide(1, stddev_pop({c})), 0)"
        for c in CLUSTER_FEATURES
    )
    day_count, *scaling_params = daily_weather.selectExpr(
        "count(*)",
        f"array({', '.join(f'coalesce(avg({c}), 0)' for c in CLUSTER_FEATURES)})",
        f"array({', '.join(scale_exprs)})",
    ).first()
    model = RegimeModel(*scaling_params, centres=[[0.0] * len(CLUSTER_FEATURES)])
    if not day_count:
        return model
    features = daily_weather.select(
        array_to_vector(F.array(_scale_features(model))).alias("features")
    )
    kmeans_model = KMeans(k=num_regimes, seed=1, maxIter=100, tol=2e-3).fit(features)
    model = model._replace(
        centres=[centre.tolist() for centre in kmeans_model.clusterCenters()]
    )
    regime_temps = daily_weather.groupBy(predict_regime(model)).avg("maxtemp").collect()
    sorted_by_temp = sorted(regime_temps, key=lambda row: row[1])
    return model._replace(
        centres=[model.centres[regime_id - 1] for regime_id, _ in sorted_by_temp]
    )


def predict_regime(model: RegimeModel) -> Column:
    """Return the 1-based index of the nearest centroid."""
    features = _scale_features(model)
    squared_distances = [
        sum((x - c) ** 2 for x, c in zip(features, centre)) for centre in model.centres
    ]
    distances = F.array(squared_distances)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _scale_features(model: RegimeModel) -> list[Column]:
    feature_params = zip(CLUSTER_FEATURES, model.means, model.scales)
    return [(F.expr(feature) - mean) * scale for feature, mean, scale in feature_params]
