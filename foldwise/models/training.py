"""Training set, base classes and scoring helpers shared by all learners."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import (
    COMPACT_VECTOR,
    batch_udf,
    vectors_to_matrix,
    matrix_to_vectors,
)
from foldwise.functions import ColumnOrName
from foldwise.runtime import run_in_parallel, materialise

# A trained model, which returns one score per row of a feature matrix.
type Model = Callable[[np.ndarray], np.ndarray]


class TrainingSet:
    """Labelled rows, prepared once and shared across learners. Use as a context manager.

    The columns are ``id``, ``features`` and ``label``, and optionally ``fit`` (default 0) and
    ``weight`` (default 1). Rows with a null label are dropped. When fits share rows, as folds do,
    ``per_fit`` derives those columns from examples with an ``id``. The examples are stored only
    once, and each fit is a view over them.
    """

    def __init__(
        self,
        examples: DataFrame,
        per_fit: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = examples.sparkSession
        self._per_fit = per_fit
        self.rows = self._view(examples)
        self._examples = examples if per_fit else self.rows
        is_compact = dict(self.rows.dtypes)["features"] == COMPACT_VECTOR
        n_features = F.length("features.bytes") if is_compact else F.size("features")
        shapes = self.rows.groupBy("fit").agg(F.count("*"), F.max(n_features)).collect()
        self.sizes: dict[int, int] = {fit: size for fit, size, _ in sorted(shapes)}
        self.width: int = max((width for _, _, width in shapes), default=0)
        self._cache: DataFrame | None = None
        self._cached_rows: DataFrame | None = None
        self.n_tasks: int | None = None
        self._derived: dict[Hashable, tuple[threading.Lock, list]] = {}
        self._preparing = threading.RLock()

    def _view(self, examples: DataFrame) -> DataFrame:
        rows = self._per_fit(examples) if self._per_fit else examples

        def column_or_default(name: str, default: int) -> str:
            return name if name in rows.columns else str(default)

        return rows.where("label IS NOT NULL").selectExpr(
            f"int({column_or_default('fit', 0)}) AS fit",
            "id",
            "features",
            "double(label) AS label",
            f"double({column_or_default('weight', 1)}) AS weight",
        )

    @property
    def cached_rows(self) -> DataFrame:
        """``rows``, cached on first access, for learners that make many passes.

        Spark sizes the partitions. They are sorted by id and checkpointed, so that partitions
        are recovered unchanged after executor loss.
        """
        with self._preparing:
            if self._cached_rows is None:
                partitioned = self._examples.repartition("id").sortWithinPartitions(
                    "id"
                )
                self._cache = materialise(partitioned).persist()
                self.n_tasks = self._cache.rdd.getNumPartitions()
                self._cached_rows = self._view(self._cache)
            return self._cached_rows

    def derived[T](self, key: Hashable, factory: Callable[[], T]) -> T:
        """Return the value cached under ``key``, calling ``factory`` once across all learners."""
        lock, cached = self._derived.setdefault(key, (threading.Lock(), []))
        with lock:
            if not cached:
                cached.append(factory())
            return cached[0]

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *error: object) -> None:
        if self._cache is not None:
            self._cache.unpersist()


def _score_batch(
    models: Mapping[int, Model], vectors: pa.Array, fit_ids: pa.Array
) -> np.ndarray:
    matrix = vectors_to_matrix(vectors)
    fits = fit_ids.to_numpy()
    scores = np.full(len(fits), np.nan)
    for fit in models.keys() & set(np.unique(fits)):
        scores[fits == fit] = models[fit](matrix[fits == fit])
    return scores


def score_column(
    models: Mapping[int, Model],
    features: ColumnOrName = "features",
    fit: ColumnOrName = "fit",
) -> Column:
    """Score each row with its fit's model. The score is null if that fit had no training rows."""

    def score(vectors: pa.Array, fit_ids: pa.Array) -> pa.Array:
        return pa.array(_score_batch(models, vectors, fit_ids), from_pandas=True)

    return batch_udf(score, "double")(features, fit)


def union_with_key(dfs: Mapping[int | str, DataFrame], key_col: str) -> DataFrame:
    """Union the DataFrames by name, adding each one's key as the column ``key_col``."""
    keyed_dfs = [df.withColumn(key_col, F.lit(key)) for key, df in dfs.items()]
    return reduce(DataFrame.unionByName, keyed_dfs)


class Learner(ABC):
    """A model's hyperparameters. A classifier's score is the predicted probability of class 1."""

    # False for a classifier whose score is a margin, where positive values favour class 1.
    gives_probability: ClassVar[bool] = True

    @abstractmethod
    def predict(self, training: TrainingSet, test_df: DataFrame) -> DataFrame:
        """Train one model per fit, and replace ``features`` in ``test_df`` with ``score``.

        ``test_df`` must have ``fit``, ``id`` and ``features``. Other columns are passed through.
        """

    @classmethod
    def predict_each(
        cls, learners: Sequence["Learner"], training: TrainingSet, test_df: DataFrame
    ) -> DataFrame:
        """Union the predictions of all learners, identified by a zero-based ``setting_no``."""
        scored = run_in_parallel(
            training.spark, lambda learner: learner.predict(training, test_df), learners
        )
        return union_with_key(dict(enumerate(scored)), "setting_no")


class ModelLearner(Learner):
    """A learner whose models have a bounded size, so they can be sent to executors for scoring."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> Mapping[int, Model]:
        """Train one model per fit."""

    def predict(self, training: TrainingSet, test_df: DataFrame) -> DataFrame:
        return test_df.withColumn("score", score_column(self.fit(training))).drop(
            "features"
        )

    @classmethod
    def fit_each(
        cls, learners: Sequence["ModelLearner"], training: TrainingSet
    ) -> Sequence[Mapping[int, Model]]:
        """Run ``fit`` for each learner in parallel."""
        return run_in_parallel(
            training.spark, lambda learner: learner.fit(training), learners
        )

    @classmethod
    def predict_each(
        cls,
        learners: Sequence["ModelLearner"],
        training: TrainingSet,
        test_df: DataFrame,
    ) -> DataFrame:
        """Train all learners and score ``test_df`` with their models in a single pass."""
        fitted = cls.fit_each(learners, training)

        def score(vectors: pa.Array, fit_ids: pa.Array) -> pa.Array:
            return matrix_to_vectors(
                np.column_stack(
                    [_score_batch(models, vectors, fit_ids) for models in fitted]
                )
            )

        scores = batch_udf(score, "array<double>")("features", "fit")
        scored = test_df.select(
            "*", F.posexplode_outer(scores).alias("setting_no", "score")
        )
        return scored.withColumn("score", F.nanvl("score", F.lit(None))).drop(
            "features"
        )
