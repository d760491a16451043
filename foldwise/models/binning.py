"""Feature binning for tree training: one byte per feature, with duplicate rows aggregated.

Tree splits only compare values with bin edges, so rows with identical bins can be aggregated into
one weighted row. With categorical features and only a few numeric ones, the size of the binned
table plateaus as the input grows.
"""

from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import (
    splitmix64_mix,
    matrix_to_binary,
    vectors_to_matrix,
    matrix_to_vectors,
)
from foldwise.models.tallies import FitTable, RowBatch
from foldwise.models.training import TrainingSet
from foldwise.operators.sampling import uniform
from foldwise.runtime import materialise, ship_package

N_BINS = 64
# Approximate number of rows per fit, sampled by id, used to compute the quantile bin edges.
# All rows are still binned and used for training.
EDGE_SAMPLE_SIZE = 10_000
# Sample counts use a normal approximation for rows that aggregate at least this many examples.
LARGE_COUNT_THRESHOLD = 64
# Leading random bits that index the lookup table; nearly always enough to determine a sample count.
LOOKUP_BITS = 10


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute ``N_BINS - 1`` ascending bin edges for one feature, padded with infinity.

    Edges are always placed at zero and at both ends of the range of ``values``, so an indicator can
    be split on even if it is too rare to appear in the sample. NaN sorts above all edges.
    """
    distinct, counts = np.unique(
        np.where(np.isfinite(values), values, 0), return_counts=True
    )
    n_inner = N_BINS - 4
    split_idx = np.arange(len(distinct) - 1)
    if len(split_idx) > n_inner:
        # Cap the counts so that a very frequent value takes up only one bin.
        for _ in range(8):
            counts = counts.clip(max=counts.sum() / n_inner)
        target_ranks = np.arange(1, n_inner + 1) * counts.sum() / (n_inner + 1)
        split_idx = np.searchsorted(counts.cumsum(), target_ranks).clip(
            max=split_idx[-1]
        )
    fixed_edges = np.nextafter(distinct[0], -np.inf), 0.0, distinct[-1]
    edges = np.union1d(
        distinct[split_idx] / 2 + distinct[split_idx + 1] / 2, fixed_edges
    )
    return np.pad(edges, (0, N_BINS - 1 - len(edges)), constant_values=np.inf)


def to_bins(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, the number of its feature's edges below it.

    With no features, return a single column of zeros.
    """
    bins = np.zeros((len(features), max(len(edges), 1)), np.uint8)
    for i, feature_edges in enumerate(edges):
        if features.dtype == np.uint8:
            bins[:, i] = np.searchsorted(feature_edges, np.arange(256)).take(
                features[:, i]
            )
        else:
            bins[:, i] = np.searchsorted(feature_edges, features[:, i])
    return bins


class BinnedDataset(NamedTuple):
    """The aggregated rows of all fits, and each fit's bin edges with one row per feature."""

    table: FitTable
    edges: Mapping[int, np.ndarray]


def _fit_edges(training: TrainingSet, seed: int) -> dict[int, np.ndarray]:
    shape = training.width, N_BINS - 1

    def compute_edge_matrix(features: np.ndarray) -> np.ndarray:
        return np.reshape(
            [compute_bin_edges(values) for values in features.T.astype(float)], shape
        )

    def compute_group_edges(sample: pa.Table) -> pa.Table:
        edges = compute_edge_matrix(vectors_to_matrix(sample["features"])).reshape(
            1, shape[0] * shape[1]
        )
        return pa.table({"fit": sample["fit"][:1], "edges": matrix_to_vectors(edges)})

    sizes = ", ".join(f"{fit:d}, {size:d}L" for fit, size in training.sizes.items())
    edge_table = (
        training.rows.filter(
            uniform("id", seed) * F.expr(f"map({sizes})[fit]") < EDGE_SAMPLE_SIZE
        )
        .select("fit", "features")
        .groupBy("fit")
        .applyInArrow(compute_group_edges, "fit INT, edges ARRAY<DOUBLE>")
        .toArrow()
    )
    edges = vectors_to_matrix(edge_table["edges"]).reshape(len(edge_table), *shape)
    default_edges = dict.fromkeys(
        training.sizes, compute_edge_matrix(np.zeros((1, training.width)))
    )
    return default_edges | dict(zip(edge_table["fit"].to_pylist(), edges, strict=True))


def with_bins(df: DataFrame, edges: Mapping[int, np.ndarray]) -> DataFrame:
    """Replace ``features`` with one-byte bin indices, using the edges of each row's fit."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = batch["fit"].to_numpy()
            features = vectors_to_matrix(batch["features"])
            bins = np.empty((len(fits), max(features.shape[1], 1)), np.uint8)
            for fit in np.unique(fits):
                bins[fits == fit] = to_bins(edges[fit], features[fits == fit])
            yield batch.drop_columns("features").append_column(
                "features", matrix_to_binary(bins)
            )

    passthrough_ddl = df.drop("features").schema.toNullable().toDDL()
    return df.mapInArrow(bin_rows, f"{passthrough_ddl}, features BINARY")


def with_pool_ids(df: DataFrame, edges: Mapping[int, np.ndarray]) -> DataFrame:
    """Replace ``features`` with ``pool_id``, the row's ``id`` when binned with ``keep_labels``."""
    pool_id = F.xxhash64("features", F.col("label") + 0.0)
    return with_bins(df, edges).withColumn("pool_id", pool_id).drop("features")


def _aggregate_binned_rows(
    df: DataFrame, edges: Mapping[int, np.ndarray], keep_labels: bool
) -> DataFrame:
    binned_df = with_bins(df.select("fit", "label", "weight", "features"), edges)
    group_cols = ["features"]
    aggs = [F.count("*").alias("count"), F.sum("weight").alias("weight")]
    if keep_labels:
        group_cols.append("label")
    else:
        aggs.append(
            F.expr("zeroifnull(try_divide(sum(weight * label), sum(weight))) AS label")
        )
    agg_df = (
        binned_df.groupBy("fit", *group_cols)
        .agg(*aggs)
        .withColumn("id", F.xxhash64(*group_cols))
    )
    return materialise(agg_df.sortWithinPartitions("fit"))


def binned(training: TrainingSet, seed: int, keep_labels: bool) -> BinnedDataset:
    """Bin and aggregate a training set, which must not be empty. Learners share the result.

    Each fit's edges are computed from its own rows only. Without ``keep_labels``, rows that differ
    only in their label are aggregated using the mean label, which is sufficient for squared error.
    """

    def build_dataset() -> BinnedDataset:
        ship_package(training.spark)
        edges = _fit_edges(training, seed)
        agg_df = _aggregate_binned_rows(training.rows, edges, keep_labels)
        sizes = dict(sorted(agg_df.groupBy("fit").count().collect()))
        return BinnedDataset(
            FitTable(agg_df, sizes, max(training.width, 1), feature_bytes=1), edges
        )

    return training.derived(("binned", seed, keep_labels), build_dataset)


@cache
def _build_cdf_table(chances: tuple[float, ...]) -> np.ndarray:
    """Build a table whose row n is the CDF of the sample count for n examples, offset by n."""
    cdf = np.ones((LARGE_COUNT_THRESHOLD, 3 * LARGE_COUNT_THRESHOLD))
    pmf = np.ones(1)
    for row in cdf:
        row[: len(pmf)] = pmf.cumsum().clip(max=1)
        pmf = np.convolve(pmf, chances)[: len(row) - 1]
    return cdf + np.arange(LARGE_COUNT_THRESHOLD)[:, None]


def _search_sample_counts(
    chances: tuple[float, ...], counts: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    """Map 32 random bits to a sample count for ``counts`` examples using the inverse CDF."""
    cdf = _build_cdf_table(chances)
    return (
        np.searchsorted(cdf.ravel(), counts + (random_bits + 0.5) / 2**32)
        - counts * cdf.shape[1]
    )


@cache
def _build_sample_count_lookup(chances: tuple[float, ...]) -> np.ndarray:
    """Tabulate sample counts by example count and leading random bits; -1 if more bits are needed."""
    counts = np.arange(LARGE_COUNT_THRESHOLD)[:, None]
    step = 1 << 32 - LOOKUP_BITS
    starts = np.arange(0, 2**32, step)
    min_draws, max_draws = (
        _search_sample_counts(chances, counts, bits)
        for bits in (starts, starts + step - 1)
    )
    return np.where(min_draws == max_draws, min_draws, -1)


def compute_sample_counts(
    batch: RowBatch, seeds: np.ndarray, chances: tuple[float, ...]
) -> np.ndarray:
    """Return how many times each aggregated row is sampled, with one output row per seed.

    Each example is drawn k times with probability ``chances[k]``. The result depends only on the
    seed and the row, so it is deterministic across tasks and retries.
    """
    random_bits = splitmix64_mix(seeds[:, None] ^ batch.id.view(np.uint64))
    is_large = batch.count >= LARGE_COUNT_THRESHOLD
    small_counts = np.where(is_large, 0, batch.count)
    prefix = (random_bits >> 64 - LOOKUP_BITS).view(np.int64)
    draws = _build_sample_count_lookup(chances).take(
        (small_counts << LOOKUP_BITS) + prefix
    )
    miss_idx = np.flatnonzero(draws < 0)
    search_args = (
        small_counts.take(miss_idx % len(small_counts)),
        random_bits.take(miss_idx) >> 32,
    )
    draws.put(miss_idx, _search_sample_counts(chances, *search_args))
    if is_large.any():
        support = np.arange(len(chances))
        mean = support @ chances
        large_counts = batch.count[is_large]
        angle = (random_bits[:, is_large] & 0xFFFFFFFF) * (2 * np.pi / 2**32)
        normal = np.sqrt(
            -2 * np.log(((random_bits[:, is_large] >> 32) + 0.5) / 2**32)
        ) * np.cos(angle)
        stddev = np.sqrt(large_counts * ((support - mean) ** 2 @ chances))
        draws[:, is_large] = (large_counts * mean + stddev * normal).round().clip(0)
    return draws


def compute_sample_weights(
    batch: RowBatch, seeds: np.ndarray, chances: tuple[float, ...]
) -> np.ndarray:
    """Scale the result of ``compute_sample_counts`` by each row's mean example weight."""
    return compute_sample_counts(batch, seeds, chances) * (batch.weight / batch.count)
