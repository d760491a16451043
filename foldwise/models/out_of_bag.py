"""Out-of-bag (OOB) evaluation of random forests (Breiman 1996).

A bootstrap sample omits about a third of the examples. Each example is scored by the trees that
omitted it, so one forest is enough where cross-validation needs one per fold. A third of a small
forest has higher variance than the whole, so estimates for small forests are slightly pessimistic.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import vectors_to_matrix, matrix_to_vectors
from foldwise.models.binning import binned, compute_sample_counts, with_pool_ids
from foldwise.models.forests import (
    BOOTSTRAP_PROBABILITIES,
    TreeBatch,
    Forest,
    TreeConfig,
    group_settings_by_layout,
    grow_waves,
)
from foldwise.models.tallies import RowBatch
from foldwise.models.training import TrainingSet
from foldwise.models.trees import MAX_VISITS_PER_BATCH, Trees, tree_seeds
from foldwise.operators.joins import lookup
from foldwise.runtime import materialise, spread


def _out_of_bag_votes(
    rows: RowBatch, trees: Trees, seeds: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each row's OOB vote sums, then counts, over the first n trees for each n in ``sizes``.

    For pooled examples, only the total sample count is known. Each tree is then weighted by the
    probability that a given example was never sampled, which is 0 or 1 for a pool of one.
    """
    oob_weights = (
        (1 - 1 / rows.count)
        ** compute_sample_counts(rows, seeds, BOOTSTRAP_PROBABILITIES)
    ).T
    votes = oob_weights * trees.value[trees.leaves(rows.features)]
    return np.hstack(
        [
            values.cumsum(axis=1)[:, sizes - 1] * (sizes > 0)
            for values in (votes, oob_weights)
        ]
    )


def _accumulate_wave_votes(
    pools_df: DataFrame,
    wave: Mapping[TreeBatch, tuple],
    forests: Mapping[int, tuple[TreeConfig, int]],
) -> DataFrame:
    """Add a wave's ``_out_of_bag_votes`` to the ``sums`` of the pooled rows, without a shuffle."""
    trees_by_fit = defaultdict(list)
    for batch, (trees, _) in wave.items():
        seeds = tree_seeds(batch.recipe.seed, batch.numbers)
        trees_by_fit[batch.fit].append((trees, seeds, batch.shares(forests.values())))
    trees_bc = pools_df.sparkSession.sparkContext.broadcast(trees_by_fit)
    chunk_size = max(
        1, MAX_VISITS_PER_BATCH // max(len(batch.numbers) for batch in wave)
    )

    def add_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            records[i : i + chunk_size]
            for records in batches
            for i in range(0, len(records), chunk_size)
        )
        for chunk in chunks:
            fits = chunk["fit"].to_numpy()
            sums = vectors_to_matrix(chunk["sums"]).copy()
            for fit in trees_bc.value.keys() & np.unique(fits).tolist():
                rows = RowBatch.of(chunk.filter(fits == fit))
                sums[fits == fit] += sum(
                    _out_of_bag_votes(rows, *args) for args in trees_bc.value[fit]
                )
            yield chunk.drop_columns("sums").append_column(
                "sums", matrix_to_vectors(sums)
            )

    updated_df = materialise(
        pools_df.mapInArrow(add_votes, pools_df.schema.toNullable())
    )
    trees_bc.destroy()
    return updated_df


def out_of_bag_scores(settings: Sequence[Forest], training: TrainingSet) -> DataFrame:
    """Return each training row's ``fit``, ``id``, ``label`` and OOB ``score`` per ``setting_no``.

    The score is null if every tree sampled the row. Among settings that differ only in tree count,
    only the largest forest is trained, one wave at a time. Empty input gives an empty DataFrame.
    """
    if not all(setting.recipe(training.width).bootstrap for setting in settings):
        raise ValueError(
            "a single tree, or trees with random cuts, leave no example out"
        )
    base_cols = "fit", "id", "label"
    if not training.sizes:
        return training.rows.selectExpr(*base_cols, "0 AS setting_no", "0D AS score")

    def score_layout(
        layout: tuple[int, bool], forests: Mapping[int, tuple[TreeConfig, int]]
    ) -> DataFrame:
        (table, edges), n = binned(training, *layout), len(forests)
        initial_cols = {"state": F.lit(0.0), "sums": F.array_repeat(F.lit(0.0), 2 * n)}
        pools_df = spread(table.rows, "id").withColumns(initial_cols)
        for wave in grow_waves(table, dict(sorted(forests.values()))):
            pools_df = _accumulate_wave_votes(pools_df, wave, forests)
        means = f"zip_with(slice(sums, 1, {n}), slice(sums, -{n}, {n}), (a, b) -> try_divide(a, b))"
        pool_scores_df = pools_df.selectExpr(
            "fit", "id AS pool_id", f"{means} AS scores"
        )
        scored_df = lookup(
            with_pool_ids(training.rows, edges),
            pool_scores_df,
            ["fit", "pool_id"],
            "inner",
        )
        scores_by_setting = F.map_from_arrays(F.lit(list(forests)), "scores")
        return scored_df.select(
            *base_cols, F.explode(scores_by_setting).alias("setting_no", "score")
        )

    forests_by_layout = group_settings_by_layout(settings, training.width)
    return reduce(
        DataFrame.union, (score_layout(*group) for group in forests_by_layout.items())
    )
