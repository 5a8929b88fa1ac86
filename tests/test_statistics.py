from __future__ import annotations

import math

import numpy as np
import pytest

from gridpanel.operators import quantiles
from gridpanel.operators.quantiles import (
    box_summary,
    exact_quantiles,
    profile_numeric_columns,
)
from gridpanel.operators.regression import fit_least_squares
from gridpanel.operators.reshape import full_outer_join, pivot_sum
from gridpanel.operators.statistics import (
    correlation_matrix,
    profile_text_column,
    welch_ttest,
)
from tests.support import assert_rows, make_df


def test_exact_quantiles_for_groups_spanning_multiple_blocks(spark, as_on_a_cluster):
    rng = np.random.default_rng(4)
    groups = {
        "hot": rng.normal(1e9, 1, 3000),
        "one value dominates": np.append(np.zeros(900), rng.exponential(5, 200)),
        "pair": np.array([-1.0, 2.0]),
        "single": np.array([7.0]),
    }
    rows = [(key, value) for key in groups for value in (*groups[key], None, math.nan)]
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.9, "most": 1.0}
    quantiles_df = exact_quantiles(
        make_df(spark, "key string, x double", rows), ["key"], "x", probabilities
    )
    for key, n, *results in quantiles_df.collect():
        values = groups.pop(key)
        assert n == len(values)
        assert results == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-15
        )
    assert not groups


def test_box_summary(spark, as_on_a_cluster):
    samples = {
        "outlier": [1, 2, 3, 4, 100],
        "on the fence": [-1, 2, 3, 4, 7],
        "single": [5],
        "none": [None],
    }
    df = make_df(
        spark, "key string, x int", [(key, x) for key in samples for x in samples[key]]
    )
    assert_rows(
        box_summary(df, ["key"], "x"),
        [
            ("outlier", 22.0, math.sqrt(1902.5), 5, 2, 3, 4, 1, 4, 1),
            ("on the fence", 3.0, math.sqrt(8.5), 5, 2, 3, 4, -1, 7, 0),
            ("single", 5.0, None, 1, 5, 5, 5, 5, 5, 0),
        ],
    )


@pytest.mark.parametrize("accuracy", [quantiles.SKETCH_ACCURACY, 3])
def test_profile_quartiles_are_exact_regardless_of_sketch_accuracy(
    spark, monkeypatch, accuracy
):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    rng = np.random.default_rng(8)
    columns = {"smooth": rng.normal(size=20_002), "tied": rng.poisson(1, 20_002) * 1.0}
    df = make_df(spark, "smooth double, tied double", zip(*columns.values()))
    assert_rows(
        profile_numeric_columns(df, list(columns)).select(
            "column_name", "q1", "median", "q3"
        ),
        [
            (name, *np.quantile(values, [0.25, 0.5, 0.75]))
            for name, values in columns.items()
        ],
    )


def test_profiles_include_columns_with_only_missing_values(spark):
    rows = [(1e9 + 1, None, "b"), (1e9 + 2, math.nan, "a"), (1e9 + 3, None, None)]
    df = make_df(spark, "large double, absent double, label string", rows)
    assert_rows(
        profile_numeric_columns(df, ["large", "absent"]),
        [
            (
                "large",
                3,
                0,
                1e9 + 2,
                1.0,
                1e9 + 1,
                1e9 + 1.5,
                1e9 + 2,
                1e9 + 2.5,
                1e9 + 3,
            ),
            ("absent", 0, 3, *[None] * 7),
        ],
    )
    assert_rows(profile_text_column(df, "label"), [("label", 2, 2, "a", 1)])


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, 4.0, 0.1),
        (3.0, 7.0, 0.1),
        (math.nan, 100.0, 0.1),
        (9.0, None, None),
    ]
    df = make_df(spark, "x double, y double, flat double", rows).repartition(3)
    matrix = {
        (a, b): (n, r) for a, b, n, r in correlation_matrix(df, df.columns).collect()
    }
    assert len(matrix) == 9
    assert (
        matrix["x", "y"] == matrix["y", "x"] == (3, pytest.approx(0.993399, abs=1e-6))
    )
    assert matrix["x", "x"] == (4, pytest.approx(1))
    assert matrix["y", "flat"] == matrix["flat", "flat"] == (4, None)


def test_correlation_matrix_returns_all_pairs_for_empty_input(spark):
    matrix_df = correlation_matrix(make_df(spark, "x double, y double", []), ["x", "y"])
    assert_rows(matrix_df, [(a, b, 0, None) for a in "xy" for b in "xy"])


def test_welch_ttest(spark):
    rows = [(False, x, 0.1, x, x) for x in (1, 2, 3, 4)]
    rows += [(True, x, 0.7, 5 if x == 2 else None, 9) for x in (2, 4, 6, 8, 10)]
    df = make_df(
        spark,
        "flag boolean, usual int, constant double, too_few int, one_flat int",
        rows,
    )
    results = {
        row[0]: row[1:] for row in welch_ttest(df, "flag", df.columns[1:]).collect()
    }
    assert results["usual"] == pytest.approx(
        (4, 5, 2.5, 6, -2.251436, 5.520788, 0.069134), abs=1e-6
    )
    assert results["constant"][4:] == results["too_few"][4:] == (None, None, None)
    # With three degrees of freedom, the Student's t CDF has a closed form.
    t_stat, dof, p_value = results["one_flat"][4:]
    angle = math.atan(abs(t_stat) / math.sqrt(3))
    assert (dof, p_value) == pytest.approx(
        (3, 1 - (2 * angle + math.sin(2 * angle)) / math.pi)
    )


def test_least_squares_fits_only_groups_with_a_unique_solution(spark):
    a, b, noise = np.random.default_rng(5).normal(size=(3, 50))
    y = 4 + 2 * a - 3 * b + noise
    groups = {
        "sound": (a, b, y),
        "flat target": (a, b, np.full(50, 0.1)),
        "collinear": (a, 3 * a + 1, y),
        "flat predictor": (a, np.full(50, 0.1), y),
        "too few": (a[:2], b[:2], y[:2]),
    }
    rows = [(key, *row) for key in groups for row in zip(*groups[key])] + [
        ("sound", None, 1.0, 1.0)
    ]
    df = make_df(spark, "key string, a double, b double, y double", rows)
    fits = {
        fit.key: fit
        for fit in fit_least_squares(df, ["key"], ["a", "b"], "y").collect()
    }
    expected_coefficients, (rss,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(50), a, b]), y
    )
    assert set(fits) == {"sound", "flat target"}
    assert (fits["sound"].n, fits["sound"].coefficients) == (
        50,
        pytest.approx(expected_coefficients),
    )
    assert fits["sound"].r_squared == pytest.approx(1 - rss / (50 * y.var()))
    assert fits["flat target"].coefficients == pytest.approx([0.1, 0, 0])
    assert fits["flat target"].r_squared is None


def test_full_outer_join_keeps_all_keys(spark):
    left_df = make_df(spark, "key int, x double", [(1, 1.0), (2, None)])
    right_df = make_df(spark, "key int, y string", [(2, "two"), (3, "three")])
    assert_rows(
        full_outer_join([left_df, right_df], ["key"]),
        [(1, 1.0, None), (2, None, "two"), (3, None, "three")],
    )
    with pytest.raises(ValueError, match="'x'"):
        full_outer_join([left_df, left_df], ["key"])


def test_pivot_distinguishes_null_values_from_missing_rows(spark):
    df = make_df(
        spark,
        "day int, region string, x int",
        [(1, "A", None), (1, "B", 2), (2, "C", 5)],
    )
    assert_rows(
        pivot_sum(df, ["day"], "region", "x", {"A": "a", "B": "b"}),
        [(1, 0, 2), (2, None, None)],
    )
