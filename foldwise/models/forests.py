"""Decision trees, random forests and extremely randomised trees of any size.

Tree n depends only on the seed and on n, so a smaller forest is a prefix of a larger one. Trees
are trained in waves: groups of batches with a bounded node count. Each wave is scored and then
discarded, and its votes are summed in a DataFrame, so memory does not grow with the tree count.

A large forest would need hundreds of waves. If a fit's aggregated training rows and distinct test
rows fit in one task, its trees are split across tasks instead, then trained and scored locally.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import batch_udf, vectors_to_matrix, matrix_to_vectors
from foldwise.models.binning import binned, compute_sample_weights, to_bins, with_bins
from foldwise.models.tallies import (
    FitTable,
    RowBatch,
    Training,
    sum_over_rows,
    train_locally,
)
from foldwise.models.training import Learner, TrainingSet
from foldwise.models.trees import (
    IMPURITIES,
    MAX_VISITS_PER_BATCH,
    Trees,
    grow,
    tree_seeds,
)
from foldwise.operators.joins import lookup, cogroup_by_task
from foldwise.runtime import (
    run_in_parallel,
    materialise,
    create_small_dataframe,
    spread,
)

# Held-out accuracy of the passenger and vector forests plateaus at this depth.
FOREST_DEPTH = 16
# Up to this depth, transferring a tree's histograms is cheaper than shuffling its rows.
SHALLOW_DEPTH = 12
# Maximum number of nodes per wave, unless the wave is a single tree.
WAVE_NODES = 1 << 22
# Waves are trained and scored concurrently, so that one can run while another is waiting.
MAX_CONCURRENT_WAVES = 3
# Minimum tree count at which it pays to repartition a small test set across all cores.
LARGE_FOREST_THRESHOLD = 100
# Poisson(1) probabilities of a row appearing 0, 1, 2, ... times in a bootstrap sample.
BOOTSTRAP_PROBABILITIES = tuple(math.exp(-1) / math.factorial(k) for k in range(14))


class TreeConfig(NamedTuple):
    """Hyperparameters that, together with a tree index, determine how a tree is trained."""

    depth: int
    n_choices: int
    impurity: str
    seed: int
    bootstrap: bool
    random_cuts: bool

    @property
    def layout(self) -> tuple[int, bool]:
        """The arguments for ``binned``: the seed, and whether to preserve distinct labels."""
        return self.seed, self.bootstrap or self.impurity != "variance"

    def grow(
        self, width: int, tree_indices: range, subtree_rows: int = 0
    ) -> Training[tuple[Trees, np.ndarray]]:
        """Train the given trees. A tree with an empty sample predicts the mean label."""
        seeds = tree_seeds(self.seed, tree_indices)

        def get_weights_and_labels(rows: RowBatch) -> tuple[np.ndarray, np.ndarray]:
            if self.bootstrap:
                return (
                    compute_sample_weights(rows, seeds, BOOTSTRAP_PROBABILITIES),
                    rows.label,
                )
            return (
                np.broadcast_to(rows.weight, (len(seeds), len(rows.weight))),
                rows.label,
            )

        tree_args = (
            width,
            self.depth,
            seeds,
            self.n_choices,
            self.impurity,
            self.random_cuts,
        )
        trees, gains = yield from grow(get_weights_and_labels, *tree_args, subtree_rows)
        if np.isnan(trees.value).any():
            label_sum, weight_sum = yield from sum_over_rows(
                2, lambda r: [r.weight @ r.label, r.weight.sum()]
            )
            trees.value[np.isnan(trees.value)] = (
                label_sum / weight_sum if weight_sum else 0.0
            )
        return trees, gains


class TreeBatch(NamedTuple):
    """A range of trees from one fit that are trained together."""

    fit: int
    recipe: TreeConfig
    numbers: range

    def shares(self, forests: Iterable[tuple[TreeConfig, int]]) -> np.ndarray:
        """Count the trees in this batch that belong to each ``(config, size)`` forest."""
        counts = [
            size * (config == self.recipe) - self.numbers.start
            for config, size in forests
        ]
        return np.clip(counts, 0, len(self.numbers))


def _batches(
    sizes: Mapping[int, int], n_trees: Mapping[TreeConfig, int], n_trained: int = 0
) -> Iterator[tuple[TreeBatch, int]]:
    """Yield the tree batches for fits of the given sizes, each with its maximum node count."""
    for fit, size in sizes.items():
        for config, count in n_trees.items():
            nodes_per_tree = 2 * min(size, 2**config.depth)
            batch_size = (
                min(
                    MAX_VISITS_PER_BATCH // (size * config.n_choices),
                    WAVE_NODES // nodes_per_tree,
                )
                or 1
            )
            for start in range(n_trained, count, batch_size):
                tree_indices = range(start, min(start + batch_size, count))
                yield TreeBatch(fit, config, tree_indices), len(
                    tree_indices
                ) * nodes_per_tree


def _waves(
    sizes: Mapping[int, int], n_trees: Mapping[TreeConfig, int], n_trained: int = 0
) -> Iterator[list[TreeBatch]]:
    wave, n_nodes = [], 0
    for batch, max_nodes in _batches(sizes, n_trees, n_trained):
        if wave and n_nodes + max_nodes > WAVE_NODES:
            yield wave
            wave, n_nodes = [], 0
        wave.append(batch)
        n_nodes += max_nodes
    if wave:
        yield wave


def _grow_wave(table: FitTable, wave: Sequence[TreeBatch]) -> dict[TreeBatch, tuple]:
    jobs = []
    for fit, config, tree_indices in wave:
        use_local_subtrees = (
            table.sizes[fit] > table.task_rows and config.depth > SHALLOW_DEPTH
        )
        subtree_rows = table.task_rows if use_local_subtrees else 0
        jobs.append(
            (fit, partial(config.grow, table.width, tree_indices, subtree_rows))
        )
    return dict(zip(wave, table.train(jobs), strict=True))


def grow_waves(
    table: FitTable, n_trees: Mapping[TreeConfig, int], n_trained: int = 0
) -> Iterator[dict[TreeBatch, tuple]]:
    """Yield trees and gains by wave, skipping the first ``n_trained`` of each fit and config."""
    return (_grow_wave(table, wave) for wave in _waves(table.sizes, n_trees, n_trained))


def _prefix_sums(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    return values.cumsum(axis=1)[:, counts - 1] * (counts > 0)


def wave_votes(
    test_df: DataFrame,
    wave: Mapping[TreeBatch, tuple],
    edges: Mapping[int, np.ndarray],
    forests: Mapping[int, tuple[TreeConfig, int]],
) -> DataFrame:
    """Compute one wave's contribution to the ``score`` of each test row, per ``setting_no``."""
    batches_by_fit = defaultdict(list)
    for batch, (trees, _) in wave.items():
        batches_by_fit[batch.fit].append((trees, batch.shares(forests.values())))
    models = {fit: (edges[fit], batches) for fit, batches in batches_by_fit.items()}
    broadcast_models = test_df.sparkSession.sparkContext.broadcast(models)
    sizes = [size for _, size in forests.values()]

    def compute_votes(vectors: pa.Array, fit_ids: pa.Array) -> pa.Array:
        features = vectors_to_matrix(vectors)
        fits = fit_ids.to_numpy()
        votes = np.zeros((len(fits), len(sizes)))
        for fit in np.unique(fits).tolist():
            (fit_edges, batches), idx = broadcast_models.value[fit], np.flatnonzero(
                fits == fit
            )
            bins = to_bins(fit_edges, features[idx])
            votes[idx] = sum(
                trees.combined(bins, partial(_prefix_sums, n)) for trees, n in batches
            )
        return matrix_to_vectors(votes / sizes)

    votes = F.posexplode_outer(
        batch_udf(compute_votes, "array<double>")("features", "fit")
    )
    votes_df = materialise(
        test_df.filter(F.col("fit").isin(*models))
        .select("*", votes.alias("setting_no", "score"))
        .withColumn("setting_no", F.get(F.lit(list(forests)), "setting_no"))
        .drop("features")
    )
    broadcast_models.destroy()
    return votes_df


def _votes_by_wave(
    test_df: DataFrame,
    table: FitTable,
    edges: Mapping[int, np.ndarray],
    forests: Mapping[int, tuple[TreeConfig, int]],
) -> list[DataFrame]:
    """Train the forests of all fits and return the ``wave_votes`` of each wave."""

    def train_and_score(wave: Sequence[TreeBatch]) -> DataFrame:
        return wave_votes(test_df, _grow_wave(table, wave), edges, forests)

    waves = _waves(table.sizes, dict(sorted(forests.values())))
    return run_in_parallel(
        test_df.sparkSession, train_and_score, waves, MAX_CONCURRENT_WAVES
    )


def sum_votes(vote_dfs: Sequence[DataFrame]) -> DataFrame:
    """Sum votes across waves, in sorted order so that identical rows round identically."""
    if len(vote_dfs) == 1:
        return vote_dfs[0]
    keys = ["fit", "id", "setting_no"]
    columns = vote_dfs[0].columns
    passthrough = (
        F.first(name).alias(name) for name in columns if name not in (*keys, "score")
    )
    score = F.expr(
        "aggregate(sort_array(collect_list(score)), 0D, (a, b) -> a + b) AS score"
    )
    return (
        reduce(DataFrame.union, vote_dfs)
        .groupBy(*keys)
        .agg(score, *passthrough)
        .select(*columns)
    )


def _compute_votes_in_tasks(
    distinct_df: DataFrame,
    table: FitTable,
    forests: Mapping[int, tuple[TreeConfig, int]],
) -> DataFrame:
    """Return the summed ``_votes`` per forest for each distinct ``fit`` and binned vector."""
    spark, batches_by_fit, task_batches = (
        distinct_df.sparkSession,
        defaultdict(list),
        [],
    )
    for batch, _ in _batches(table.sizes, dict(sorted(forests.values()))):
        batches_by_fit[batch.fit].append(batch)
    # Make the task count a multiple of the core count, unless it is high enough to balance anyway.
    cores = spark.sparkContext.defaultParallelism
    tasks_per_fit = min(
        cores // math.gcd(cores, len(batches_by_fit)),
        math.ceil(6 * cores / len(batches_by_fit)),
    )
    for batches in batches_by_fit.values():
        task_batches += (
            batches[i::tasks_per_fit] for i in range(min(tasks_per_fit, len(batches)))
        )

    def train_and_score(train_table: pa.Table, test_table: pa.Table) -> pa.Table:
        rows = RowBatch.of(train_table.sort_by("id"))
        bins = vectors_to_matrix(test_table["features"])
        votes = np.zeros((len(bins), len(forests)))
        for batch in task_batches[test_table["_task"][0].as_py()]:
            trees, _ = train_locally(
                rows, batch.recipe.grow(bins.shape[1], batch.numbers)
            )
            votes += trees.combined(
                bins, partial(_prefix_sums, batch.shares(forests.values()))
            )
        return test_table.select(["fit", "features"]).append_column(
            "_votes", matrix_to_vectors(votes)
        )

    tasks_df = create_small_dataframe(
        spark, enumerate(group[0].fit for group in task_batches), "_task INT, fit INT"
    )
    input_dfs = table.rows.withColumn("state", F.lit(0.0)), distinct_df
    replicated_dfs = (df.join(F.broadcast(tasks_df), "fit") for df in input_dfs)
    sum_sql = f"""aggregate(sort_array(collect_list(_votes)), array_repeat(0D, {len(forests)}),
        (so_far, own) -> zip_with(so_far, own, (a, b) -> a + b)) AS _votes"""
    return (
        cogroup_by_task(
            *replicated_dfs,
            len(task_batches),
            train_and_score,
            "fit INT, features BINARY, _votes ARRAY<DOUBLE>",
        )
        .groupBy("fit", "features")
        .agg(F.expr(sum_sql))
    )


def _train_and_score_in_tasks(
    test_df: DataFrame,
    table: FitTable,
    edges: Mapping[int, np.ndarray],
    forests: Mapping[int, tuple[TreeConfig, int]],
) -> tuple[list[DataFrame], FitTable]:
    """Return scored rows for fits small enough for one task, and a table of the remaining fits."""
    small_fits = {
        fit: size for fit, size in table.sizes.items() if size <= table.task_rows
    }
    if (
        sum(n for _, n in _batches(small_fits, dict(sorted(forests.values()))))
        <= WAVE_NODES
    ):
        return [], table
    binned_df = materialise(
        with_bins(test_df.filter(F.col("fit").isin(*small_fits)), edges)
    )
    keyed_df = binned_df.withColumn("_fit", F.col("fit").cast("int"))
    distinct_df = materialise(keyed_df.selectExpr("_fit AS fit", "features").distinct())
    n_distinct = dict(distinct_df.groupBy("fit").count().collect())
    small_fits = {
        fit: size
        for fit, size in small_fits.items()
        if n_distinct.get(fit, 0) <= table.task_rows
    }
    if not small_fits:
        return [], table
    votes_df = _compute_votes_in_tasks(
        distinct_df, table._replace(sizes=small_fits), forests
    )
    score_exprs = (
        f"({setting_no:d} AS setting_no, _votes[{index}] / {size:d} AS score)"
        for index, (setting_no, (_, size)) in enumerate(forests.items())
    )
    joined_df = lookup(
        keyed_df,
        votes_df.withColumnRenamed("fit", "_fit"),
        ["_fit", "features"],
        "inner",
    )
    scored_df = joined_df.select(
        *test_df.drop("features").columns, F.inline(F.array(*map(F.expr, score_exprs)))
    )
    remaining_fits = {
        fit: size for fit, size in table.sizes.items() if fit not in small_fits
    }
    return [materialise(scored_df)], table._replace(sizes=remaining_fits)


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest. A single tree uses all rows; with 'all' features it is a decision tree.

    ``split_features`` sets the number of candidate features per split: 'all', 'sqrt', 'log2',
    'onethird' or a number. Test rows must have an ``id`` that is unique within their fit.

    With ``random_cuts`` the trees are extremely randomised (Geurts, Ernst and Wehenkel 2006): each
    uses all rows, and evaluates only one random bin threshold per candidate feature.
    """

    n_trees: int = 10
    depth: int = FOREST_DEPTH
    split_features: str = "all"
    seed: int = 0
    impurity: str = "variance"
    random_cuts: bool = False

    def __post_init__(self) -> None:
        if self.impurity not in IMPURITIES:
            raise ValueError(f"unknown impurity {self.impurity!r}")
        if self.n_trees < 1:
            raise ValueError("a forest needs at least one tree")

    def recipe(self, width: int) -> TreeConfig:
        """Build the tree config for data with ``width`` features."""
        width = max(width, 1)
        strategies = {
            "all": width,
            "sqrt": width**0.5,
            "log2": math.log2(width),
            "onethird": width / 3,
        }
        n_requested = math.ceil(
            float(strategies.get(self.split_features, self.split_features))
        )
        n_candidates = min(max(n_requested, 1), width)
        bootstrap = self.n_trees > 1 and not self.random_cuts
        return TreeConfig(
            self.depth,
            n_candidates,
            self.impurity,
            self.seed,
            bootstrap,
            self.random_cuts,
        )

    def predict(self, training: TrainingSet, test_df: DataFrame) -> DataFrame:
        return self.predict_each([self], training, test_df).drop("setting_no")

    @classmethod
    def predict_each(
        cls, settings: Sequence["Forest"], training: TrainingSet, test_df: DataFrame
    ) -> DataFrame:
        """Score each setting, training just the largest of those that differ only in tree count."""
        null_scores = F.posexplode(
            F.array_repeat(F.lit(None).cast("double"), len(settings))
        )
        untrained_df = test_df.filter(~F.col("fit").isin(*training.sizes)).drop(
            "features"
        )
        scored_dfs = [
            untrained_df.select("*", null_scores.alias("setting_no", "score"))
        ]
        if not training.sizes:
            return scored_dfs[0]
        if (
            is_large := max(setting.n_trees for setting in settings)
            >= LARGE_FOREST_THRESHOLD
        ):
            test_df = spread(test_df, "id")
        for layout, forests in group_settings_by_layout(
            settings, training.width
        ).items():
            table, edges = binned(training, *layout)
            if is_large:
                task_scored_dfs, table = _train_and_score_in_tasks(
                    test_df, table, edges, forests
                )
                scored_dfs += task_scored_dfs
            if vote_dfs := _votes_by_wave(test_df, table, edges, forests):
                scored_dfs.append(sum_votes(vote_dfs))
        return reduce(DataFrame.union, scored_dfs)


def group_settings_by_layout(
    settings: Sequence[Forest], width: int
) -> dict[tuple, dict[int, tuple[TreeConfig, int]]]:
    """Map each setting's index to its tree config and tree count, grouped by binning layout."""
    forests_by_layout = defaultdict(dict)
    for setting_no, setting in enumerate(settings):
        config = setting.recipe(width)
        forests_by_layout[config.layout][setting_no] = config, setting.n_trees
    return forests_by_layout


@dataclass(frozen=True)
class ForestClassifier(Forest):
    """A random forest for binary classification, using 'gini' or 'entropy' impurity."""

    split_features: str = "sqrt"
    impurity: str = "gini"

    @classmethod
    def predict_each(
        cls, settings: Sequence["Forest"], training: TrainingSet, test_df: DataFrame
    ) -> DataFrame:
        scored_df = super().predict_each(settings, training, test_df)
        # Floating-point error can push the sum across waves slightly above 1.
        return scored_df.withColumn("score", F.expr("IF(score > 1, 1D, score)"))


@dataclass(frozen=True)
class ForestRegressor(Forest):
    """A random forest for regression that minimises squared error."""


def feature_importances(
    forest: Forest, training: TrainingSet, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation across trees of each feature's importance.

    Importance is the normalised impurity decrease. Trees with no splits are excluded. If no tree
    splits, all features get equal importance.
    """
    n_trees = 0
    sums = np.zeros(width)
    sum_squares = np.zeros(width)
    if training.sizes:
        table = binned(training, forest.seed, keep_labels=True).table
        for wave in grow_waves(table, {forest.recipe(width): forest.n_trees}):
            gains = np.vstack([gains for _, gains in wave.values()])
            gains = gains[gains.any(axis=1)]
            importances = gains / gains.sum(axis=1, keepdims=True)
            n_trees += len(importances)
            sums = sums + importances.sum(axis=0)
            sum_squares = sum_squares + (importances**2).sum(axis=0)
    if not n_trees:
        return np.full(width, 1 / width), np.zeros(width)
    return sums / n_trees, np.sqrt(
        (sum_squares / n_trees - (sums / n_trees) ** 2).clip(0)
    )
