"""Persisted forests: trees are stored in a table and loaded one wave (group of batches) at a time."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.models.binning import binned
from foldwise.models.forests import (
    TreeBatch,
    Forest,
    TreeConfig,
    grow_waves,
    sum_votes,
    wave_votes,
)
from foldwise.models.training import TrainingSet
from foldwise.models.trees import Trees
from foldwise.runtime import (
    materialise,
    resolve_output_folder,
    create_small_dataframe,
    spread,
)

# One row per tree batch. ``wave`` and ``first`` are the first tree indices of the wave and batch.
TREES_SCHEMA = (
    "wave INT, first INT, roots ARRAY<INT>, feature ARRAY<INT>, cut ARRAY<SMALLINT>,"
    " child ARRAY<INT>, value ARRAY<DOUBLE>, depth INT"
)


def _grow_forest(
    train_df: DataFrame, forest: Forest, start_idx: int
) -> tuple[np.ndarray, DataFrame]:
    """Train the trees from ``start_idx`` onwards and return the bin edges and the tree table.

    The trees are written to the shared folder as Parquet.
    """
    spark = train_df.sparkSession
    output_dir = resolve_output_folder(train_df.sparkSession, None)
    with TrainingSet(train_df.drop("fit")) as training:
        if not training.sizes:
            raise ValueError("there are no labelled rows to grow a forest on")
        config = forest.recipe(training.width)
        table, edges = binned(training, *config.layout)
        for wave in grow_waves(table, {config: forest.n_trees}, start_idx):
            wave_id = next(iter(wave)).numbers.start
            rows = [
                (
                    wave_id,
                    batch.numbers.start,
                    *trees._replace(cut=trees.cut.astype(np.int16)),
                )
                for batch, (trees, _) in wave.items()
            ]
            create_small_dataframe(spark, rows, TREES_SCHEMA).write.mode(
                "append"
            ).parquet(output_dir)
    return edges[0], spark.read.schema(TREES_SCHEMA).parquet(output_dir)


@dataclass(frozen=True)
class ForestTable:
    """A pipeline step that replaces ``features`` with a forest's ``score``.

    It can be persisted with ``ModelStore``. Training and scoring hold at most one wave of ``trees``
    in memory. Input rows require a unique ``id``.
    """

    forest: Forest
    edges: np.ndarray
    trees: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, forest: Forest) -> Self:
        """Train a forest on ``id``, ``features`` and ``label``. At least one row must be labelled."""
        return cls(forest, *_grow_forest(train_df, forest, 0))

    def first_trees(self, n_trees: int) -> Self:
        """Return the forest truncated to its first ``n_trees`` trees, for faster scoring."""
        if not min(2, self.forest.n_trees) <= n_trees <= self.forest.n_trees:
            raise ValueError(f"{self.forest} does not begin with a forest of {n_trees}")
        return replace(self, forest=replace(self.forest, n_trees=n_trees))

    def grown_to(self, train_df: DataFrame, n_trees: int) -> Self:
        """Extend the forest to ``n_trees`` on the same data, training only the missing trees."""
        extended = replace(self.forest, n_trees=n_trees)
        n_features = len(self.edges)
        if extended.recipe(n_features) != self.forest.recipe(n_features):
            return self.fit(train_df, extended)
        edges, new_trees = _grow_forest(
            train_df, extended, self.trees.agg(F.sum(F.size("roots"))).first()[0]
        )
        if not np.array_equal(edges, self.edges):
            raise ValueError("the forest was grown on other examples")
        return replace(self, forest=extended, trees=self.trees.union(new_trees))

    def _waves(self, config: TreeConfig) -> Iterator[dict[TreeBatch, tuple]]:
        active_df = self.trees.filter(F.col("first") < self.forest.n_trees)
        for (wave_id,) in sorted(active_df.select("wave").distinct().collect()):
            rows = active_df.filter(F.col("wave") == wave_id).toArrow().sort_by("first")
            wave = {}
            for _, start_idx, *node_arrays, depth in zip(*rows.columns, strict=True):
                trees = Trees(
                    *(arr.values.to_numpy() for arr in node_arrays), depth.as_py()
                )
                tree_indices = range(
                    start_idx.as_py(), start_idx.as_py() + len(trees.roots)
                )
                wave[TreeBatch(0, config, tree_indices)] = trees, None
            yield wave

    def __call__(self, rows: DataFrame) -> DataFrame:
        config = self.forest.recipe(len(self.edges))
        input_df = materialise(spread(rows, "id").withColumn("fit", F.lit(0)))
        settings = {0: (config, self.forest.n_trees)}
        votes = [
            wave_votes(input_df, wave, {0: self.edges}, settings)
            for wave in self._waves(config)
        ]
        return sum_votes(votes).drop("fit", "setting_no")
