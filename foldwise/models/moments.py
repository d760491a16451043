"""Means and cross-products of the training rows, and the projections derived from them.

A single pass produces a matrix whose size depends only on the number of features. These statistics
are sufficient for PCA and all least-squares fits.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row

from foldwise.arrays import (
    batch_udf,
    row_products,
    vectors_to_matrix,
    matrix_to_vectors,
)
from foldwise.functions import ColumnOrName
from foldwise.models.sums import ExampleBatch, sum_per_fit

# A direction with at most this fraction of the largest variance is treated as rounding noise.
NEGLIGIBLE_VARIANCE = 1e-12


class Moments(NamedTuple):
    """Total weight, means and centred scatter matrix of the features, followed by the label."""

    weight: float
    means: np.ndarray
    scatter: np.ndarray


def _merge_moments(first: tuple, second: tuple) -> tuple:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
    (weight_a, means_a, scatter_a), (weight_b, means_b, scatter_b) = first, second
    fraction_b = weight_b / (weight_a + weight_b)
    delta = means_b - means_a
    scatter = scatter_a + scatter_b + weight_a * fraction_b * np.outer(delta, delta)
    return weight_a + weight_b, means_a + fraction_b * delta, scatter


def pooled(moments: Iterable[Moments]) -> Moments:
    """Merge the moments of several sets of rows, such as all folds but one."""
    return Moments(*reduce(_merge_moments, moments))


def get_reference_row(rows: DataFrame) -> Row | None:
    """Return a row to shift the data by before summing, so large means do not cost precision."""
    return rows.select("features", "label").first()


def measure_moments(
    rows: DataFrame,
    weigh: Callable[[ExampleBatch], np.ndarray] = lambda batch: batch.weight,
    about: Row | None = None,
    n_tasks: int | None = None,
) -> dict[int, Moments]:
    """Compute moments per fit. For repeated calls, pass ``get_reference_row`` and the partition count."""
    about = about or get_reference_row(rows)
    if about is None:
        return {}
    origin = np.array([0, *about.features, about.label])

    def compute_sums(batch: ExampleBatch) -> np.ndarray:
        values = np.column_stack(
            [np.ones_like(batch.label), batch.features, batch.label]
        )
        shifted = (values - origin) * np.sqrt(weigh(batch))[:, None]
        return (shifted.T @ shifted).ravel()

    def to_moments(sums: np.ndarray) -> Moments:
        weight = sums[0, 0]
        offsets = sums[0, 1:] / sums[0, 0]
        scatter = sums[1:, 1:] - weight * np.outer(offsets, offsets)
        # Zero out features that are constant within a fit, as their scatter is only rounding noise.
        has_variance = scatter.diagonal() > NEGLIGIBLE_VARIANCE * sums.diagonal()[1:]
        return Moments(
            weight, origin[1:] + offsets, scatter * np.outer(has_variance, has_variance)
        )

    totals = sum_per_fit(rows, compute_sums, n_tasks)
    return {
        fit: to_moments(sums.reshape(len(origin), -1)) for fit, sums in totals.items()
    }


@dataclass(frozen=True)
class Projection:
    """Orthonormal ``directions`` from an ``origin``, sorted by descending training ``variances``."""

    origin: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        return row_products(matrix - self.origin, self.directions)

    @property
    def whitening(self) -> np.ndarray:
        """Scale factors that give each component unit variance, or 0 if it has no variance."""
        return np.where(self.variances > 0, self.variances, np.inf) ** -0.5

    def column(self, vector: ColumnOrName, whiten: bool = False) -> Column:
        """Project a vector column onto the directions."""
        scale = self.whitening if whiten else 1.0

        def project(vectors: pa.Array) -> pa.Array:
            return matrix_to_vectors(self(vectors_to_matrix(vectors)) * scale)

        return batch_udf(project, "array<double>")(vector)


def _feature_moments(rows: DataFrame) -> Moments | None:
    examples_df = rows.selectExpr("0 AS fit", "features", "0D AS label", "1D AS weight")
    moments = measure_moments(examples_df).get(0)
    return moments and Moments(
        moments.weight, moments.means[:-1], moments.scatter[:-1, :-1]
    )


def _top_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenpairs, with each vector's largest-magnitude entry made positive."""
    eigvals, eigvecs = np.linalg.eigh(matrix)
    eigvals = eigvals[::-1][:k]
    eigvecs = eigvecs[:, ::-1][:, :k]
    max_abs_idx = np.abs(eigvecs).round(12).argmax(axis=0)
    return eigvecs * np.sign(eigvecs[max_abs_idx, np.arange(len(eigvals))]), eigvals


def fit_pca(rows: DataFrame, k: int) -> Projection | None:
    """Compute the top ``k`` principal components from the sample covariance of ``features``.

    A zero-variance component projects everything to 0. Return None for fewer than two rows.
    """
    moments = _feature_moments(rows)
    if moments is None or moments.weight < 2 or not len(moments.means):
        return None
    directions, variances = _top_eigenpairs(moments.scatter / (moments.weight - 1), k)
    has_variance = variances > NEGLIGIBLE_VARIANCE * variances[0]
    return Projection(
        moments.means, directions * has_variance, variances * has_variance
    )


def fit_truncated_svd(rows: DataFrame, k: int) -> Projection | None:
    """Fit a truncated SVD: the ``k`` directions that best preserve the uncentred sum of squares."""
    moments = _feature_moments(rows)
    if moments is None or not len(moments.means):
        return None
    second_moments = moments.scatter / moments.weight + np.outer(
        moments.means, moments.means
    )
    return Projection(np.zeros_like(moments.means), *_top_eigenpairs(second_moments, k))
