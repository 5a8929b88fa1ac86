"""Grouped ordinary least squares regression.

Spark aggregates each group to its means and covariances in one pass. Only that small matrix
is passed to NumPy, so large or skewed groups are supported.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], predictors: Sequence[str], target: str
) -> DataFrame:
    """Fit OLS per group, returning ``n``, ``r_squared`` and ``coefficients`` (intercept first).

    Rows with missing values are dropped. Groups without a unique solution are omitted.
    ``r_squared`` is null if the target is constant.
    """
    columns = [f"double(`{name}`)" for name in (*predictors, target)]

    def to_array_sql(exprs) -> str:
        return f"array({', '.join(exprs)})"

    covariances = (
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    moments_df = (
        df.dropna(subset=[*predictors, target])
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"{to_array_sql(f'avg({col})' for col in columns)} AS means"),
            F.expr(
                f"{to_array_sql(f'min({col}) < max({col})' for col in columns)} AS varies"
            ),
            F.expr(f"{to_array_sql(covariances)} AS covariances"),
        )
    )
    solve_udf = F.arrow_udf(
        _solve_groups, "coefficients array<double>, r_squared double"
    )
    # Marked nondeterministic only so that the filter below does not evaluate the UDF again.
    fit = solve_udf.asNondeterministic()("means", "varies", "covariances")
    fits_df = moments_df.withColumn("fit", fit).selectExpr(*keys, "n", "fit.*")
    return fits_df.filter("coefficients IS NOT NULL")


def _solve_groups(means: pa.Array, varies: pa.Array, covariances: pa.Array) -> pa.Array:
    groups = zip(means.to_pylist(), varies.to_pylist(), covariances.to_pylist())
    fit_type = pa.struct(
        {"coefficients": pa.list_(pa.float64()), "r_squared": pa.float64()}
    )
    return pa.array([_solve_normal_equations(*group) for group in groups], fit_type)


def _solve_normal_equations(
    means: list[float], varies: list[bool], upper_triangle: list[float]
) -> dict:
    """Solve the normal equations on standardised predictors. The last variable is the target."""
    if not all(varies[:-1]):
        return {}
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return {}
    target_cov = covariance[:-1, -1] * varies[-1]
    slopes = np.linalg.solve(correlation, target_cov / scale) / scale
    return {
        "coefficients": [means[-1] - slopes @ means[:-1], *slopes],
        "r_squared": (
            min(slopes @ target_cov / covariance[-1, -1], 1.0) if varies[-1] else None
        ),
    }
