"""PCA whitening of embeddings, using an exact covariance matrix.

Entries are quantized by rounding down to an integer grid. Each task shifts every dimension to start
at 0 and packs its bit planes across rows into 64-bit words. The cross-product of two dimensions is
then the sum, over pairs of planes, of the popcount of their AND, weighted by the planes' powers of
two. Sums remain integers until they are centred, so arbitrarily large offsets in the data lose no
precision, and the fit is independent of partitioning. Only one matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.arrays import to_list_array, slice_batch

_ENTRIES_PER_BLOCK = 1 << 20
_WORDS_PER_BLOCK = 1 << 16
_WORD_BITS = 64
# Products of quantized values up to this magnitude, summed over 10^13 rows, fit in decimal(38).
_MAX_GRID_MAGNITUDE = 2.0**40


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform. Statistics are in quantized units set by ``steps_per_unit``."""

    steps_per_unit: float
    n: int
    sums: tuple[int, ...]
    total_variance: float
    # Eigenvalues in descending order, and the matching unit eigenvectors as columns.
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Return ``(vec_id, deviation, whitened)`` for every row that ``fit_whitening`` would use.

        ``whitened`` has one value per component. ``deviation`` is the squared distance from the
        mean times ``n`` squared, which is an integer; it is exact, or null if it overflows a long.
        A vector with more dimensions than the fitted transform raises an error.
        """
        model_broadcast = embeddings.sparkSession.sparkContext.broadcast(self)
        return embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
            lambda batches: model_broadcast.value._whiten(batches),
            "vec_id long, deviation long, whitened array<double>",
        )

    def _whiten(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = max(self.n, 1)
        mean, remainder = (
            np.array([divmod(total, n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        projection = self.axes / np.sqrt(self.variances)
        for batch, points in _quantize_embeddings(
            batches, self.steps_per_unit, len(self.sums)
        ):
            if points.shape[1] > len(self.sums):
                raise ValueError(
                    f"a vector has over the {len(self.sums)} dimensions of the fit"
                )
            centred = (points - mean) - remainder / n
            # Integers wrap on overflow, so the sum is exact where the float estimate shows it fits.
            deviation = np.square(n * (points - mean) - remainder).sum(axis=1)
            estimate = np.square(n * centred).sum(axis=1)
            offsets = np.arange(len(batch) + 1) * len(self.variances)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "deviation": pa.array(
                        deviation, mask=(estimate > 1.5 * 2**63) | (deviation < 0)
                    ),
                    "whitened": to_list_array((centred @ projection).ravel(), offsets),
                }
            )


def fit_whitening(
    embeddings: DataFrame, components: int = 32, steps_per_unit: float = 64
) -> Whitening:
    """Fit up to ``components`` principal components to all vectors in the ``embedding`` column.

    An entry ``c`` is quantized to ``floor(steps_per_unit * c)``; a magnitude above 2^40 raises an
    error. Zero-variance directions cannot be whitened and are dropped. Each axis is oriented so
    that its largest-magnitude entry is positive, and axes with equal variance form an arbitrary
    basis of their eigenspace.

    Vectors that are null or have a null or non-finite entry are skipped. Short or empty vectors
    are zero-padded. Rows with null or duplicate ids are included. Other columns are not read. If
    the input is empty or all vectors are identical, the transform has no components.
    """
    if components < 1 or steps_per_unit <= 0:
        raise ValueError("components and steps_per_unit must be positive")

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0), object)
        for _, points in _quantize_embeddings(batches, steps_per_unit):
            smaller, total = sorted(
                [total, cross_products(_prepend_ones(points))], key=len
            )
            total[: len(smaller), : len(smaller)] += smaller
        yield _matrix_to_cells(total, pa.decimal128(38))

    cells = embeddings.select("embedding").mapInArrow(
        compute_moments, "i int, j int, value decimal(38)"
    )
    moments = np.frompyfunc(int, 1, 1)(_sum_matrices(cells))
    n, sums = moments[0, 0], moments[0, 1:]
    covariance = ((n * moments[1:, 1:] - np.outer(sums, sums)) / max(n, 1) ** 2).astype(
        float
    )
    variances, axes = _principal_axes(covariance, components)
    return Whitening(
        steps_per_unit, n, tuple(sums), np.trace(covariance), variances, axes
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the max absolute difference between the ``whitened`` covariance and the identity."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1))
        for batch in filter(len, batches):
            values = batch["whitened"].flatten().to_numpy()
            rows = _prepend_ones(values.reshape(len(batch), len(values) // len(batch)))
            total = total + rows.T @ rows
        yield _matrix_to_cells(total, pa.float64())

    cells = whitened.select("whitened").mapInArrow(
        compute_moments, "i int, j int, value double"
    )
    moments = _sum_matrices(cells).astype(float)
    means = moments / max(moments[0, 0], 1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def cross_products(points: np.ndarray) -> np.ndarray:
    """Compute ``points.T @ points`` as arbitrary-precision integers, using bit-plane popcounts."""
    minima = points.min(axis=0)
    shifted = np.zeros(
        (points.shape[1], -(-len(points) // _WORD_BITS) * _WORD_BITS), np.int64
    )
    shifted[:, : len(points)] = (points - minima).T
    max_value = int(shifted.max())
    downcast = shifted.astype(np.min_scalar_type(max_value))
    planes = [
        np.packbits((downcast >> bit & 1).astype(np.uint8), axis=1).view(np.uint64)
        for bit in range(max_value.bit_length())
    ]
    dtype = np.int64 if len(points) * max_value**2 < 2**63 else object
    products = np.zeros((len(shifted), len(shifted)), dtype)
    for low, high in combinations_with_replacement(range(len(planes)), 2):
        popcounts = _count_shared_bits(planes[low], planes[high])
        products += (popcounts if low == high else popcounts + popcounts.T).astype(
            dtype
        ) << (low + high)
    minima = minima.astype(object)
    cross_terms = np.outer(minima, shifted.sum(axis=1).astype(object))
    return (
        products.astype(object)
        + cross_terms
        + cross_terms.T
        + len(points) * np.outer(minima, minima)
    )


def _count_shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the rows with both bits set, for each pair of dimensions from two bit planes."""
    step = max(_WORDS_PER_BLOCK // right.size, 1)
    intersections = (
        left[start : start + step, None] & right for start in range(0, len(left), step)
    )
    return np.concatenate(
        [np.bitwise_count(words).sum(axis=2, dtype=np.int64) for words in intersections]
    )


def _quantize_embeddings(
    batches: Iterator[pa.RecordBatch], steps_per_unit: float, min_dims: int = 0
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of valid rows, each with its quantized vectors as an integer matrix."""
    for batch in batches:
        for block in slice_batch(batch, _lengths(batch), _ENTRIES_PER_BLOCK):
            vectors = block["embedding"]
            is_valid = np.array(vectors.is_valid())
            row_indices = np.repeat(np.arange(len(block)), _lengths(block))
            is_valid[
                row_indices[~np.isfinite(np.asarray(vectors.flatten(), float))]
            ] = False
            if not len(block := block.filter(is_valid)):
                continue
            quantized = np.floor(
                np.asarray(block["embedding"].flatten(), float) * steps_per_unit
            )
            if np.abs(quantized).max(initial=0) > _MAX_GRID_MAGNITUDE:
                raise ValueError(
                    "an entry is too large for exact sums; lower steps_per_unit"
                )
            lengths = _lengths(block)
            points = np.zeros((len(block), max(lengths.max(), min_dims)), np.int64)
            points[np.arange(points.shape[1]) < lengths[:, None]] = quantized
            yield block, points


def _lengths(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()


def _prepend_ones(rows: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so the cross-products include the row count and column sums."""
    return np.insert(rows, 0, 1, axis=1)


def _matrix_to_cells(symmetric: np.ndarray, value_type: pa.DataType) -> pa.RecordBatch:
    i, j = (indices.astype(np.int32) for indices in np.triu_indices(len(symmetric)))
    return pa.record_batch(
        {"i": i, "j": j, "value": pa.array(symmetric[i, j], value_type)}
    )


def _sum_matrices(cells: DataFrame) -> np.ndarray:
    """Sum the per-task matrices element-wise on the executors."""
    i, j, sums = map(np.asarray, cells.groupBy("i", "j").sum("value").toArrow().columns)
    matrix = np.zeros((j.max(initial=0) + 1,) * 2, object)
    matrix[i, j] = matrix[j, i] = sums
    return matrix


def _principal_axes(
    covariance: np.ndarray, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:max_components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return variances[top_indices], axes[:, top_indices] * signs
