"""Logistic regression weights that can be stored as a table and applied as a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.reshape import create_literal_df

INTERCEPT = "intercept"

# Rounding makes the weights reproducible regardless of how the input is partitioned.
_WEIGHT_DECIMALS = 6


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str, l2_reg: float
) -> dict[str, float]:
    """Fit a logistic regression and return its intercept and feature weights.

    The boolean ``label`` must contain both classes. ``train_df`` is scanned once per iteration,
    so it should be materialized.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    vectors_df = assembler.transform(train_df).selectExpr(
        "features", f"double({label}) AS label"
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=l2_reg, tol=1e-4
    ).fit(vectors_df)
    weights = zip((INTERCEPT, *features), (model.intercept, *model.coefficients))
    return {term: round(float(weight), _WEIGHT_DECIMALS) for term, weight in weights}


def log_odds(weights: Mapping[str, float]) -> Column:
    """Build the log-odds expression from the feature columns named in ``weights``."""
    terms = (
        f"{w!r}D" if term == INTERCEPT else f"{w!r}D * {term}"
        for term, w in weights.items()
    )
    return F.expr(" + ".join(terms))


def weights_table(spark: SparkSession, weights: Mapping[str, float]) -> DataFrame:
    """Convert model weights to a DataFrame of ``(term, weight)`` rows."""
    return create_literal_df(spark, weights.items(), "term string, weight double")


def read_weights(weights_df: DataFrame) -> dict[str, float]:
    """Collect a ``weights_table`` DataFrame, which has one row per term, into a dict."""
    return dict(sorted(weights_df.select("term", "weight").collect()))
