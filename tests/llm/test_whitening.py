from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridpanel.llm import queries
from gridpanel.llm.whitening import cross_products, fit_whitening, identity_error
from tests.llm.support import with_dummy_columns
from tests.support import assert_rows, make_df


def make_embeddings_df(spark, rows, num_partitions=2):
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return with_dummy_columns(df, ["whitened", "deviation", "i", "value"]).repartition(
        num_partitions
    )


@pytest.mark.parametrize(
    ("rows", "bits"), [(1, 5), (63, 1), (64, 7), (1000, 9), (130, 40)]
)
def test_bit_plane_cross_products_are_exact(rows, bits):
    points = (
        np.random.default_rng(rows).integers(-(2**bits), 2**bits, (rows, 6)) + 1_000_000
    )
    assert (
        cross_products(points) == points.astype(object).T @ points.astype(object)
    ).all()


def test_sample_matches_numpy_pca(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"], float) for row in rows}
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if np.isfinite(vector).all()
    }
    points = (
        np.floor(64 * np.array(list(valid_vectors.values()))).astype(np.int64)
        + 1_000_000
    )
    scaled_centered = len(points) * points - points.sum(axis=0)
    unit_scores, singular_values, _ = np.linalg.svd(
        scaled_centered / len(points), full_matrices=False
    )

    result_pdf = queries.embedding_whitening(spark, data_dir).toPandas()
    pivoted_pdf = result_pdf.pivot(index="vec_id", columns="component")
    assert list(pivoted_pdf.index) == list(valid_vectors) and list(
        pivoted_pdf.whitened
    ) == list(range(1, 33))
    assert set(result_pdf.n) == {len(points)}
    assert (
        pivoted_pdf.deviation.values
        == np.square(scaled_centered).sum(axis=1, keepdims=True)
    ).all()
    expected = unit_scores[:, :32] * math.sqrt(len(points))
    signs = np.sign((expected * pivoted_pdf.whitened.values).sum(axis=0))
    assert np.allclose(pivoted_pdf.whitened, expected * signs, rtol=0, atol=1e-8)
    assert np.allclose(
        pivoted_pdf.explained,
        singular_values[:32] ** 2 / np.sum(singular_values**2),
        rtol=1e-10,
        atol=0,
    )
    assert (
        result_pdf.identity_error.nunique() == 1
        and result_pdf.identity_error[0] < 1e-10
    )


def test_fit_is_invariant_to_partitioning_and_offset(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (300, 5)) / 64
    baseline = fit_whitening(make_embeddings_df(spark, enumerate(vectors.tolist()), 1))
    shifted = fit_whitening(
        make_embeddings_df(spark, enumerate((vectors + 2.0**33).tolist()), 7)
    )
    assert np.array_equal(baseline.variances, shifted.variances) and np.array_equal(
        baseline.axes, shifted.axes
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 0.0], [0.0, 0.0, 0.0, -math.inf]]
    rows = [
        (1, [4.0, 0.0]),
        (1, [4.9]),
        (None, []),
        (2, [0.5, 0.5, 0.0]),
        *enumerate(invalid_vectors, 5),
    ]
    embeddings_df = make_embeddings_df(spark, rows, 3)
    whitening = fit_whitening(embeddings_df, steps_per_unit=1)
    assert (whitening.n, whitening.sums, whitening.explained) == (4, (8, 0, 0), [1.0])
    expected = [(1, 64, [1.0]), (1, 64, [1.0]), (None, 64, [-1.0]), (2, 64, [-1.0])]
    assert_rows(whitening.apply(embeddings_df), expected)


def test_whitens_high_dimensional_vectors_with_equal_variances(spark):
    rows = list(enumerate(np.concatenate([np.eye(3, 400), -np.eye(3, 400)]).tolist()))
    whitening = fit_whitening(make_embeddings_df(spark, rows))
    assert whitening.explained == pytest.approx([1 / 3] * 3)
    assert identity_error(whitening.apply(make_embeddings_df(spark, rows))) < 1e-12
    assert identity_error(
        whitening.apply(make_embeddings_df(spark, rows[:1]))
    ) == pytest.approx(1)


def test_deviation_is_exact_or_null_on_overflow(spark):
    max_safe_value = math.isqrt(2**63 - 1)
    whitening = fit_whitening(make_embeddings_df(spark, [(0, [0.0])]), steps_per_unit=1)
    outliers_df = make_embeddings_df(
        spark,
        [(1, [float(max_safe_value)]), (2, [max_safe_value + 1.0]), (3, [2.0**32])],
    )
    assert_rows(
        whitening.apply(outliers_df),
        [(1, max_safe_value**2, []), (2, None, []), (3, None, [])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0])] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, rows):
    make_embeddings_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.embedding_whitening(spark, str(tmp_path)).collect() == []
