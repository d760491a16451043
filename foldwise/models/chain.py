"""Pipelines of encoders and models that are fitted once, persisted and applied to new data.

A step is a dataclass that adds columns to a DataFrame, so ``ModelStore`` can persist any step or
pipeline. Each step holds all its fitted state and transforms rows independently. The text steps
join against a vocabulary of any size and require a unique ``id`` column.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import batch_udf, vectors_to_matrix, matrix_to_vectors
from foldwise.functions.numeric import doubles
from foldwise.functions.vectors import assemble_vector, unit_length
from foldwise.models.moments import Projection, fit_pca
from foldwise.models.subspace import COMMON_TERMS, compute_truncated_svd
from foldwise.models.training import Model, score_column
from foldwise.operators import terms
from foldwise.operators.encoders import OneHot
from foldwise.operators.joins import lookup
from foldwise.runtime import materialise, spread

type Step = Callable[[DataFrame], DataFrame]
# Fits a step on training data.
type Recipe = Callable[[DataFrame], Step]


@dataclass(frozen=True)
class TransformPipeline:
    """A sequence of steps applied in order. A pipeline is itself a step."""

    steps: Sequence[Step]

    @classmethod
    def fit(cls, train_df: DataFrame, *estimators: Recipe) -> Self:
        """Fit each step on the training data as transformed by the preceding steps."""
        steps = []
        for estimator in estimators:
            train_df = steps[-1](train_df) if steps else train_df
            steps.append(estimator(train_df))
        return cls(steps)

    def __call__(self, rows: DataFrame) -> DataFrame:
        return reduce(DataFrame.transform, self.steps, rows)


@dataclass(frozen=True)
class TfidfEncoder:
    """Replaces the ``texts`` columns with sorted vocabulary ``terms`` and their TF-IDF ``weights``.

    ``vocabulary`` holds each ``term``, its document frequency ``df`` across ``n_texts`` documents
    and its IDF (``rarity``). Out-of-vocabulary terms are dropped, so both arrays may be empty.
    """

    texts: Sequence[str]
    vocabulary: DataFrame
    n_texts: int

    @staticmethod
    def _counts(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
        terms_df = spread(rows.select("id", *texts), "id").withColumn(
            "terms", terms.terms_of(*texts)
        )
        return terms.term_counts(terms_df, "terms", "id")

    @classmethod
    def fit(
        cls, train_df: DataFrame, texts: Sequence[str], max_doc_fraction: float = 0.5
    ) -> Self:
        """Build a vocabulary of the terms found in at most ``max_doc_fraction`` of the rows."""
        n_texts = train_df.count()
        counts = cls._counts(train_df, texts)
        return cls(
            texts,
            materialise(terms.rarities(counts, n_texts, max_doc_fraction)),
            n_texts,
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        entries_sql = (
            "sort_array(collect_list((term, (1 + ln(term_count)) * rarity AS weight)))"
        )
        vectors_df = (
            lookup(self._counts(rows, self.texts), self.vocabulary, ["term"], "inner")
            .groupBy("id")
            .agg(F.expr(entries_sql).alias("_entries"))
        )
        weights = F.coalesce(unit_length("_entries.weight"), F.array())
        output_cols = {
            "terms": F.coalesce("_entries.term", F.array()),
            "weights": weights,
        }
        joined_df = rows.drop(*self.texts).join(vectors_df, "id", "left")
        return materialise(joined_df.withColumns(output_cols).drop("_entries"))


@dataclass(frozen=True)
class TopicProjector:
    """Adds ``coordinates`` by projecting ``terms`` and ``weights`` onto latent ``directions``.

    Loadings are broadcast for a bounded number of terms with the largest norm; the rest are joined.
    """

    directions: DataFrame
    singular_values: np.ndarray

    @staticmethod
    def _entries(rows: DataFrame) -> DataFrame:
        return rows.select(
            "id", F.inline(F.arrays_zip("terms", "weights")).alias("term", "weight")
        )

    @classmethod
    def fit(cls, train_df: DataFrame, n_components: int = 20) -> Self:
        """Fit the latent directions with a truncated SVD of the document-term matrix."""
        return cls(*compute_truncated_svd(cls._entries(train_df), n_components))

    def _along(self, known: pa.Table) -> Column:
        """Project each row using only the terms in ``known``, summing in the row's term order."""
        n_components = len(self.singular_values)
        sc = self.directions.sparkSession.sparkContext
        broadcast_loadings = sc.broadcast(
            (known["term"], vectors_to_matrix(known["loadings"]).T.copy())
        )

        def project_batch(doc_terms: pa.Array, weights: pa.Array) -> pa.Array:
            (vocabulary, loadings), sums = broadcast_loadings.value, np.zeros(
                (len(doc_terms), n_components)
            )
            term_idx = (
                pc.index_in(doc_terms.flatten(), vocabulary).fill_null(-1).to_numpy()
            )
            row_idx, weight = (
                pc.list_parent_indices(doc_terms).to_numpy(),
                weights.flatten().to_numpy(),
            )
            row_idx, weight, term_idx = (
                arr[term_idx >= 0] for arr in (row_idx, weight, term_idx)
            )
            for i, direction in enumerate(loadings):
                sums[:, i] = np.bincount(
                    row_idx, weight * direction[term_idx], len(doc_terms)
                )
            return matrix_to_vectors(sums)

        return batch_udf(project_batch, "array<double>")("terms", "weights")

    def __call__(self, rows: DataFrame) -> DataFrame:
        squared_norm = F.expr("aggregate(loadings, 0D, (so_far, x) -> so_far + x * x)")
        top_terms = (
            self.directions.orderBy(squared_norm.desc(), "term")
            .limit(COMMON_TERMS)
            .toArrow()
        )
        projected_df = rows.withColumn("coordinates", self._along(top_terms))
        if len(top_terms) < COMMON_TERMS:
            return materialise(projected_df)

        top_terms_df = F.broadcast(
            rows.sparkSession.createDataFrame(top_terms.select(["term"]))
        )
        tail_terms_df = self._entries(rows).join(top_terms_df, "term", "left_anti")
        zeros_sql = f"array_repeat(0D, {len(self.singular_values)})"
        # Sum in term order so that identical texts get bit-identical coordinates.
        sum_sql = f"""aggregate(sort_array(collect_list((term, weight, loadings))), {zeros_sql},
            (so_far, own) -> zip_with(so_far, own.loadings, (x, step) -> x + own.weight * step))"""
        tail_sums_df = (
            lookup(tail_terms_df, self.directions, ["term"], "inner")
            .groupBy("id")
            .agg(F.expr(sum_sql).alias("_total"))
        )
        coordinates = F.expr(
            f"zip_with(coordinates, nvl(_total, {zeros_sql}), (a, b) -> a + b)"
        )
        joined_df = projected_df.join(tail_sums_df, "id", "left").withColumn(
            "coordinates", coordinates
        )
        return materialise(joined_df.drop("_total"))


@dataclass(frozen=True)
class IndicatorEncoder:
    """Replaces each categorical column with a one-hot vector, all zeros for an unseen category."""

    codes: OneHot

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit one indicator per category in the training data."""
        return cls(OneHot.fit(train_df, columns))

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: self.codes.encode(name) for name in self.codes.codes}
        )


@dataclass(frozen=True)
class PcaProjector:
    """Replaces a vector with its PCA projection, which is empty if fitted on fewer than two rows."""

    vector: str
    projection: Projection | None
    whiten: bool = False

    @classmethod
    def fit(
        cls, train_df: DataFrame, vector: str, n_components: int, whiten: bool = False
    ) -> Self:
        """Fit the top principal components, scaled to unit variance if ``whiten`` is set."""
        features_df = train_df.select(F.col(vector).alias("features"))
        return cls(vector, fit_pca(features_df, n_components), whiten)

    def __call__(self, rows: DataFrame) -> DataFrame:
        if self.projection is None:
            return rows.withColumn(self.vector, doubles([]))
        return rows.withColumn(
            self.vector, self.projection.column(self.vector, self.whiten)
        )


@dataclass(frozen=True)
class FeatureAssembler:
    """Concatenates numeric and vector columns into ``features``, filling missing scalars with 0."""

    blocks: Sequence[str]
    to_unit_length: bool = False

    def __call__(self, rows: DataFrame) -> DataFrame:
        dtypes = dict(rows.dtypes)
        blocks = (
            name if "array" in dtypes[name] else assemble_vector(name)
            for name in self.blocks
        )
        assembled_df = rows.withColumn("features", F.concat(*blocks))
        scaled = unit_length("features") if self.to_unit_length else F.col("features")
        return assembled_df.withColumn("features", scaled)


@dataclass(frozen=True)
class ModelPredictor:
    """Scores ``features`` with a model and adds the result as column ``name``."""

    name: str
    model: Model

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.name, score_column({0: self.model}, fit=F.lit(0)))
