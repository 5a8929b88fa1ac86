"""Correlations, significance tests and null counts, computed as mergeable aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.numbers import nan_to_null
from gridpanel.operators.reshape import (
    create_literal_df,
    unpivot_columns,
    union_by_name,
)

MIN_P_VALUE = 1e-300


def pair_count(x: str, y: str) -> Column:
    """Return an aggregate that counts the rows where both columns are non-null."""
    return F.expr(f"count(`{x}`, `{y}`)")


def pearson(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate over the rows where both columns are non-null.

    The result is null if either column is constant over those rows.
    """
    both_not_null = F.isnotnull(x) & F.isnotnull(y)
    denominator = F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    corr = F.try_divide(F.regr_sxy(y, x), denominator)
    clamped_corr = F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
    x_varies, y_varies = (
        _is_non_constant(F.when(both_not_null, F.col(name))) for name in (x, y)
    )
    return F.when(x_varies & y_varies, clamped_corr)


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return ``(by, col_a, col_b, n, r)`` for every ordered pair of columns.

    Correlations use pairwise complete rows. Each ``by`` key in ``groups`` gets a matrix even if it
    has no data, as does the whole table when ``by`` is empty. Runs as one scan followed by a single
    aggregation over a few columns.
    """
    if not by:
        groups = df.sparkSession.range(1, numPartitions=1).drop("id")
    values_sql = ", ".join(f"nanvl(double(`{name}`), NULL)" for name in columns)
    values_df = df.selectExpr(*by, f"array({values_sql}) AS numbers")
    if groups is not None:
        values_df = union_by_name([values_df, groups])
    index_pairs = combinations_with_replacement(range(len(columns)), 2)
    pairs_sql = ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in index_pairs)
    upper_triangle = (
        values_df.selectExpr(*by, "numbers", f"inline(array({pairs_sql}))")
        .selectExpr(*by, "a", "b", "numbers[a] AS x", "numbers[b] AS y")
        .groupBy(*by, "a", "b")
        .agg(pair_count("x", "y").alias("n"), pearson("x", "y").alias("r"))
    )
    col_names = F.lit(list(columns))
    full_matrix = upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS first"
    )
    index_a = F.col("first")
    index_b = F.expr("a + b - first")
    return full_matrix.select(
        *by,
        col_names[index_a].alias("col_a"),
        col_names[index_b].alias("col_b"),
        "n",
        "r",
    )


def welch_ttest(
    df: DataFrame,
    flag: str,
    measures: Sequence[str],
    cohorts: tuple[str, str] = ("false", "true"),
) -> DataFrame:
    """Run Welch's two-sided t-test per measure on the unflagged mean minus the flagged mean.

    ``cohorts`` gives the suffixes of the ``n_`` and ``mean_`` columns. Nulls are dropped per
    measure. The result is null if a cohort has fewer than two values or both cohorts are constant.
    """
    all_measures = create_literal_df(df.sparkSession, zip(measures), "measure string")
    unpivoted = union_by_name([unpivot_columns(df, [flag], measures), all_measures])
    cohort_stats = unpivoted.groupBy("measure").agg(
        _cohort_stats(~F.col(flag)).alias("a"), _cohort_stats(F.col(flag)).alias("b")
    )
    test_stats = cohort_stats.selectExpr(
        "measure",
        f"a.n AS n_{cohorts[0]}",
        f"b.n AS n_{cohorts[1]}",
        f"a.mean AS mean_{cohorts[0]}",
        f"b.mean AS mean_{cohorts[1]}",
        "try_divide(a.mean - b.mean, sqrt(a.error + b.error)) AS t_statistic",
        """try_divide(
            pow(a.error + b.error, 2),
            try_divide(pow(a.error, 2), a.n - 1) + try_divide(pow(b.error, 2), b.n - 1)
        ) AS degrees_of_freedom""",
    )
    p_value = _two_sided_p_value("t_statistic", "degrees_of_freedom")
    return test_stats.withColumn(
        "p_value", F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
    )


def summarize_nulls(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count, null count and null fraction for each group and column."""
    counts_sql = ", ".join(
        f"struct('{name}' AS column_name, count(`{name}`) AS known_count)"
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(F.expr("count(*) AS row_count"), F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr(*by, "row_count", "inline(counts)")
        .selectExpr(
            "column_name",
            *by,
            "row_count",
            "row_count - known_count AS missing_count",
            "(row_count - known_count) / row_count AS missing_share",
        )
    )


def profile_text_column(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a text column's counts and mode, breaking ties by smallest value."""
    counts = (
        df.filter(f"`{column}` IS NOT NULL")
        .groupBy(column)
        .agg(F.expr("count(*) AS times"))
    )
    return counts.selectExpr(
        f"'{column}' AS column_name",
        "coalesce(sum(times), 0) AS n",
        "count(*) AS distinct_count",
        f"min_by(`{column}`, struct(-times, `{column}`)) AS top_value",
        "max(times) AS top_count",
    )


def _is_non_constant(value: Column) -> Column:
    """Return an aggregate that is true if the values are not all equal.

    Compares min and max, since rounding error can give a constant column a variance just above 0.
    """
    return F.min(value) < F.max(value)


def _cohort_stats(in_cohort: Column) -> Column:
    """Aggregate a cohort's ``value`` column into its count, mean and squared standard error."""
    value = F.when(in_cohort, nan_to_null("value"))
    se_sq = F.try_divide(
        F.var_samp(value) * _is_non_constant(value).cast("int"), F.count(value)
    )
    return F.struct(
        F.count(value).alias("n"), F.avg(value).alias("mean"), se_sq.alias("error")
    )


def _two_sided_p_value(t_col: str, dof_col: str) -> Column:
    """Return the two-sided p-value from Student's t-distribution.

    Uses the regularised incomplete beta function from Commons Math, which ships with Spark.
    """
    beta_method = "'org.apache.commons.math3.special.Beta', 'regularizedBeta'"
    beta_args = f"{dof_col} / ({dof_col} + {t_col} * {t_col}), {dof_col} / 2, 0.5D"
    return F.expr(
        f"IF({t_col} IS NULL, NULL, double(try_reflect({beta_method}, {beta_args})))"
    )
