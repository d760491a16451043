"""PCA whitening: centre embeddings, project onto principal components and scale to unit variance.

Model embeddings are anisotropic, so a few directions dominate every distance. Two passes compute
the exact mean and the centred scatter matrix, whose size depends only on the dimension. The
eigenvectors are computed by ``jacobi``, and applying them takes one more scan.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import row_products, matrix_to_vectors
from foldwise.llm.batches import Batches, Columns, map_batches, map_partitions
from foldwise.llm.frames import stage
from foldwise.llm.jacobi import compute_eigenpairs

_MAX_LONG = 2**63 - 1


def quantise_embeddings(
    embeddings: DataFrame, scale: int = 256, vector: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``x``, the vector multiplied by ``scale`` and floored to integers.

    Integers make duplicates comparable and sums exact. Rows are dropped if their vector is null or
    contains a null, NaN or infinity. Values that overflow 64 bits are clamped to the long range.
    """

    def is_finite(element: Column) -> Column:
        return F.abs(element.cast("double")) < float("inf")

    quantised = F.transform(
        vector, lambda element: F.floor(element.cast("double") * scale)
    )
    valid_df = embeddings.filter(F.forall(vector, is_finite))
    return valid_df.select(embeddings["vec_id"].cast("long"), quantised.alias("x"))


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a matrix with ``width`` columns, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(f"a vector has more than the {width} entries that were fitted")
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _sum_batch_statistics(
    vectors: DataFrame, width: int, statistic_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``statistic_fn`` to each batch and sum the resulting arrays element-wise."""

    def sum_partition(batches: Batches) -> Batches:
        sums = np.ravel(
            sum(statistic_fn(_to_padded_matrix(batch["x"], width)) for batch in batches)
        )
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "value": sums[indices].astype(float)})

    partial_sums = map_partitions(
        vectors.select("x"), sum_partition, "cell long, value double"
    )
    indices, values = partial_sums.groupBy("cell").agg(F.sum("value")).toArrow().columns
    total = np.zeros(statistic_fn(np.zeros((1, width), np.int64)).shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total


@dataclass(frozen=True)
class MeanVector:
    """The mean of ``n`` vectors, stored as exact per-dimension ``sums``."""

    n: int
    sums: tuple[int, ...]

    def offsets(self, matrix: np.ndarray) -> np.ndarray:
        """Subtract the mean from each vector, integer part first to avoid losing precision."""
        int_part = np.array([total // self.n for total in self.sums], np.int64)
        frac_part = np.array(
            [float(Fraction(total % self.n, self.n)) for total in self.sums]
        )
        half_diff = (matrix >> 1) - (int_part >> 1)
        return 2.0 * half_diff + ((matrix & 1) - (int_part & 1)) - frac_part

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """Return each vector's exact sum of (n * x - sums)^2, or null on 64-bit overflow."""
        approx = ((self.n * self.offsets(matrix)) ** 2).sum(axis=1)
        sums = np.array([total % 2**64 for total in self.sums], np.uint64)
        # This is always exact modulo 2**64; the floating-point estimate detects wraparound.
        exact = ((matrix.view(np.uint64) * np.uint64(self.n) - sums) ** 2).sum(axis=1)
        is_overflow = (approx > 1.5 * _MAX_LONG) | (exact > _MAX_LONG)
        return pa.array(exact.view(np.int64), mask=is_overflow)


@dataclass(frozen=True)
class Whitening:
    """Principal ``components`` as columns, with their ``variances`` and the ``total_variance``.

    ``identity_error`` is the maximum absolute difference between the identity matrix and the
    covariance of the whitened training vectors, measured in a separate pass.
    """

    centre: MeanVector
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)


def _compute_mean_vector(vectors: DataFrame, n: int, width: int) -> MeanVector:
    """Compute the exact mean vector.

    The high and low 32 bits are summed separately to avoid overflow before conversion to decimal.
    """

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(width, object)
        for batch in batches:
            matrix = _to_padded_matrix(batch["x"], width)
            for bits, multiplier in ((matrix >> 32, 1 << 32), (matrix & 0xFFFFFFFF, 1)):
                sums += bits.sum(axis=0).astype(object) * multiplier
        totals = pa.array(sums.tolist(), pa.decimal128(38))
        yield pa.record_batch({"place": np.arange(width), "total": totals})

    partial_sums = map_partitions(
        vectors.select("x"), sum_partition, "place long, total decimal(38)"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("total")).collect()
    return MeanVector(n, tuple(int(total) for _, total in sorted(sums)))


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Zero-pad vectors to a common width and return the distinct vectors, their count and width."""
    distinct_df = stage(vectors.select("x").distinct().withColumn("width", F.size("x")))
    n, min_width, max_width = distinct_df.agg(
        F.count("*"), F.min("width"), F.max("width")
    ).first()
    if min_width == max_width:
        return distinct_df, n, max_width or 0
    padding = F.array_repeat(F.lit(0).cast("long"), max_width - F.col("width"))
    return _deduplicate_vectors(distinct_df.select(F.concat("x", padding).alias("x")))


def fit_whitening(vectors: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit the top principal components (all by default) on the output of ``quantise_embeddings``.

    Vectors are deduplicated so that duplicates cannot bias the components, and covariances are
    divided by the distinct count. Shorter vectors are zero-padded to match the longest.
    Zero-variance directions are dropped, so an empty table or a single distinct vector yields no
    components. For tied variances, an arbitrary orthonormal basis is chosen.
    """
    distinct_df, n, width = _deduplicate_vectors(vectors)
    centre = _compute_mean_vector(distinct_df, n, width)
    if not centre.n:
        return Whitening(centre, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)

    def compute_scatter(matrix: np.ndarray) -> np.ndarray:
        centred = centre.offsets(matrix)
        return centred.T @ centred

    covariance = _sum_batch_statistics(distinct_df, width, compute_scatter) / centre.n
    variances, components = compute_eigenpairs((covariance + covariance.T) / 2)
    # Rounding depends on memory layout, so match the row-major order of a reloaded model.
    variances, components = variances[:n_components], components[:, :n_components].copy(
        "C"
    )

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        whitened = centre.offsets(matrix) @ (components / np.sqrt(variances))
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    means, *products = (
        _sum_batch_statistics(distinct_df, width, compute_moments) / centre.n
    )
    errors = (
        np.reshape(products, (len(means),) * 2)
        - np.outer(means, means)
        - np.eye(len(means))
    )
    max_error = float(np.abs(errors).max(initial=0))
    return Whitening(
        centre, components, variances, float(covariance.trace()), max_error
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Return ``vec_id``, ``whitened`` and ``deviation`` for each row from ``quantise_embeddings``.

    The deviation is exactly n^2 times the squared distance from the mean, or null on 64-bit
    overflow. Identical vectors get identical results, and ids may be null or duplicated. Other
    columns are ignored, and empty input returns no rows. A vector longer than the fitted width
    raises an error.
    """
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    def whiten_batch(batch: pa.RecordBatch) -> Columns:
        centre = broadcast_model.value.centre
        components = broadcast_model.value.components
        matrix = _to_padded_matrix(batch["x"], len(centre.sums))
        projected = row_products(centre.offsets(matrix), components)
        return {
            "whitened": matrix_to_vectors(
                projected / np.sqrt(broadcast_model.value.variances)
            ),
            "deviation": centre.deviations(matrix),
        }

    schema = "vec_id long, whitened array<double>, deviation long"
    return map_batches(vectors.select("vec_id", "x"), whiten_batch, schema)
