"""Distributed truncated SVD for matrices too wide for one machine, such as document-term matrices.

Uses randomised subspace iteration (Halko, Martinsson and Tropp 2011). The matrix is a DataFrame of
entries, and the basis is a DataFrame with one row per matrix column. Multiplying them with a join
would shuffle a full basis row per entry. Most entries in text data belong to a bounded number of
common terms, so their basis rows are broadcast and only the rare terms are joined. Driver memory
is bounded: it collects only those rows and the Gram matrix.
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import batch_udf, vectors_to_matrix, matrix_to_vectors
from foldwise.models.least_squares import ConvergenceWarning
from foldwise.models.moments import NEGLIGIBLE_VARIANCE
from foldwise.models.sums import sum_per_fit
from foldwise.operators.joins import lookup
from foldwise.runtime import materialise, ship_package

# Number of most frequent terms whose loadings are broadcast.
COMMON_TERMS = 1 << 14


class TruncatedSvd(NamedTuple):
    """A table of ``loadings`` per ``term``, with components by descending ``singular_values``."""

    table: DataFrame
    singular_values: np.ndarray


def _sum_vectors(entries: DataFrame, by: str, values: list[str]) -> DataFrame:
    sum_exprs = ", ".join(f"sum(weight * {value})" for value in values)
    return entries.groupBy(by).agg(F.expr(f"array({sum_exprs}) AS vector"))


def _multiply_matrix(
    entries: DataFrame, vectors: DataFrame, on: str, by: str, width: int
) -> DataFrame:
    """Multiply the matrix or its transpose by ``vectors``, splitting skewed terms across tasks."""
    joined = lookup(entries, vectors, [on], "inner")
    return _sum_vectors(joined, by, [f"vector[{i}]" for i in range(width)])


class _DocumentTermMatrix:
    """Sparse matrix with one row per document. ``places`` holds the indices of common terms."""

    def __init__(self, entries: DataFrame):
        term_counts = entries.groupBy("term").count().orderBy(F.desc("count"), "term")
        self._terms = term_counts.limit(COMMON_TERMS).toArrow()["term"].combine_chunks()
        term_index = {
            "term": self._terms,
            "place": np.arange(len(self._terms), dtype=np.int32),
        }
        self._common = F.broadcast(
            entries.sparkSession.createDataFrame(pa.table(term_index))
        )
        documents = materialise(
            entries.join(self._common, "term", "left")
            .groupBy("id")
            .agg(
                F.expr(
                    "collect_list((place, weight)) FILTER (WHERE place IS NOT NULL) AS common"
                ),
                F.expr(
                    "collect_list((term, weight)) FILTER (WHERE place IS NULL) AS rare"
                ),
            )
            .selectExpr(
                "id", "common.place AS places", "common.weight AS weights", "rare"
            )
        )
        self._plain = documents.filter("size(rare) = 0")
        self._mixed = documents.filter("size(rare) > 0")
        self._has_rare_terms = not self._mixed.isEmpty()
        self._schema = f"term {dict(entries.dtypes)['term']}, image ARRAY<DOUBLE>"

    def images(self, basis: DataFrame, width: int) -> DataFrame:
        """Compute ``A.T @ A @ basis`` for this matrix ``A``, as one ``image`` vector per term."""
        common_basis = basis.join(self._common, "term").toArrow().sort_by("place")
        terms = self._terms
        broadcast_basis = basis.sparkSession.sparkContext.broadcast(
            vectors_to_matrix(common_basis["vector"]).T.copy()
        )
        documents = self._plain.withColumn("vector", F.lit(None).cast("array<double>"))
        if self._has_rare_terms:
            rare_entries = self._mixed.select("id", F.inline("rare"))
            rare_scores = _multiply_matrix(rare_entries, basis, "term", "id", width)
            documents = documents.unionByName(self._mixed.join(rare_scores, "id"))

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            images = np.zeros((width, len(terms)))
            for batch in batches:
                doc_idx = pc.list_parent_indices(batch["places"]).to_numpy()
                term_idx = batch["places"].flatten().to_numpy().astype(np.int64)
                weight = batch["weights"].flatten().to_numpy()
                scores = np.zeros((width, len(batch)))
                if len(rare_entries := batch["rare"].flatten()):
                    has_rare_terms = (
                        batch["vector"].is_valid().to_numpy(zero_copy_only=False)
                    )
                    scores[:, has_rare_terms] = vectors_to_matrix(
                        batch["vector"].drop_null()
                    ).T
                for component, score, image in zip(
                    broadcast_basis.value, scores, images, strict=True
                ):
                    score += np.bincount(
                        doc_idx, weight * component.take(term_idx), len(batch)
                    )
                    image += np.bincount(
                        term_idx, weight * score.take(doc_idx), len(terms)
                    )
                if len(rare_entries):
                    rare_doc_idx = pc.list_parent_indices(batch["rare"]).to_numpy()
                    rare_images = (
                        scores.T[rare_doc_idx]
                        * rare_entries.field("weight").to_numpy()[:, None]
                    )
                    yield pa.record_batch(
                        {
                            "term": rare_entries.field("term"),
                            "image": matrix_to_vectors(rare_images),
                        }
                    )
            yield pa.record_batch({"term": terms, "image": matrix_to_vectors(images.T)})

        ship_package(basis.sparkSession)
        partials = (
            documents.drop("id")
            .mapInArrow(multiply_partition, self._schema)
            .withColumn("weight", F.lit(1))
        )
        summed = _sum_vectors(partials, "term", [f"image[{i}]" for i in range(width)])
        return summed.toDF("term", "image")


def _transform_vector(vector: str, transform: np.ndarray) -> Column:
    def apply_transform(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(vectors_to_matrix(vectors) @ transform)

    return batch_udf(apply_transform, "array<double>")(vector)


def _gram_matrix(table: DataFrame) -> np.ndarray:
    rows = table.selectExpr(
        "0 AS fit", "vector AS features", "0D AS label", "1D AS weight"
    )
    sums = sum_per_fit(rows, lambda batch: (batch.features.T @ batch.features).ravel())[
        0
    ]
    return sums.reshape(round(len(sums) ** 0.5), -1)


def _significant_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2)
    descending_idx = np.flatnonzero(values > NEGLIGIBLE_VARIANCE * values[-1])[::-1]
    return values[descending_idx], vectors[:, descending_idx]


def compute_truncated_svd(
    entries: DataFrame,
    k: int,
    n_spare: int = 30,
    tolerance: float = 0.02,
    max_passes: int = 50,
    seed: int = 0,
) -> TruncatedSvd:
    """Compute the top ``k`` singular values and right singular vectors of the uncentred matrix.

    ``entries`` has columns ``id``, ``term`` and ``weight``. Fewer components are returned if the
    rank is below ``k``. Oversampling by ``n_spare`` speeds up convergence of the trailing
    components. Iteration stops when no component changes by more than ``tolerance`` in one pass;
    the error in each singular value is then on the order of ``tolerance**2``.
    """
    entries = materialise(entries.filter("weight != 0").select("id", "term", "weight"))
    width = k + n_spare
    random_exprs = [f"(xxhash64({seed:d}, id, {i}) / {2.0**63}D)" for i in range(width)]
    basis = materialise(_sum_vectors(entries, "term", random_exprs))
    if basis.isEmpty():
        return TruncatedSvd(basis.toDF("term", "loadings"), np.zeros(0))
    matrix = _DocumentTermMatrix(entries)
    for iteration in range(max_passes):
        augmented = basis.join(matrix.images(basis, width), "term")
        augmented = materialise(
            augmented.selectExpr("term", "concat(vector, image) AS vector")
        )
        gram = _gram_matrix(augmented)

        gram_values, gram_vectors = _significant_eigenpairs(gram[:width, :width])
        whitening = gram_vectors / np.sqrt(gram_values)
        ritz_values, rotation = _significant_eigenpairs(
            whitening.T @ gram[:width, width:] @ whitening
        )
        ritz_coefs = whitening @ rotation
        loading_coefs = np.vstack([ritz_coefs, 0 * ritz_coefs])[:, :k]
        residual_coefs = np.vstack([-ritz_coefs, ritz_coefs / ritz_values])[:, :k]
        # Never stop on the first pass: the random initial basis is far from orthonormal, which
        # makes small singular values inaccurate.
        if (
            iteration
            and np.einsum("ij,ij->j", residual_coefs, gram @ residual_coefs).max()
            <= tolerance**2
        ):
            break
        # Shift by half the smallest Ritz value to widen the relative gaps that drive convergence.
        shift = ritz_values[-1] / 2
        next_vector = _transform_vector(
            "vector",
            np.vstack([-shift * ritz_coefs, ritz_coefs]) / (ritz_values - shift),
        )
        basis, width = materialise(augmented.withColumn("vector", next_vector)), len(
            ritz_values
        )
    else:
        warnings.warn(
            f"the directions still turn after {max_passes} passes",
            ConvergenceWarning,
            2,
        )
    table = materialise(
        augmented.select(
            "term", _transform_vector("vector", loading_coefs).alias("loadings")
        )
    )
    return TruncatedSvd(table, np.sqrt(ritz_values[:k]))
