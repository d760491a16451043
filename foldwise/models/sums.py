"""Single-pass aggregation of training rows into a fixed-size vector per fit, such as a Hessian."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import vectors_to_matrix, matrix_to_vectors
from foldwise.runtime import ship_package

# With at most this many tasks, partial sums are collected directly to avoid a shuffle per pass.
DIRECT_COLLECT_MAX_TASKS = 16
# Maximum number of values, across all tasks, that ``sum_batches`` collects directly.
DIRECT_COLLECT_MAX_VALUES = 1 << 17
# Executors aggregate long vectors in segments of this many elements.
SEGMENT_SIZE = 1 << 14


class ExampleBatch(NamedTuple):
    """The rows of one fit in one Arrow batch."""

    fit: int
    features: np.ndarray
    label: np.ndarray
    weight: np.ndarray


def sum_per_fit(
    df: DataFrame,
    map_fn: Callable[[ExampleBatch], np.ndarray],
    n_tasks: int | None = None,
) -> dict[int, np.ndarray]:
    """Sum ``map_fn`` over each fit's rows. ``n_tasks`` is the number of partitions, if known."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            fits, label, weight = (
                batch[name].to_numpy() for name in ("fit", "label", "weight")
            )
            features = vectors_to_matrix(batch["features"])
            for fit in np.unique(fits).tolist():
                mask = fits == fit
                sums = map_fn(
                    ExampleBatch(fit, features[mask], label[mask], weight[mask])
                )
                totals[fit] = totals.get(fit, 0.0) + sums
        for fit, sums in totals.items():
            columns = [np.full(len(sums), fit), np.arange(len(sums)), sums]
            yield pa.record_batch(columns, ["fit", "place", "value"])

    ship_package(df.sparkSession)
    schema = "fit BIGINT, place BIGINT, value DOUBLE"
    partials = df.selectExpr(*ExampleBatch._fields).mapInArrow(sum_partition, schema)
    if n_tasks is None or n_tasks > DIRECT_COLLECT_MAX_TASKS:
        partials = partials.groupBy("fit", "place").agg(F.sum("value"))
    fits, indices, values = (column.to_numpy() for column in partials.toArrow().columns)
    unique_fits = np.unique(fits).tolist()
    return {
        fit: np.bincount(indices[fits == fit], values[fits == fit])
        for fit in unique_fits
    }


def sum_batches(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    n_tasks: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``map_fn`` returns for each batch.

    Tasks emit only non-zero values. Small partial sums are collected directly; otherwise they are
    reduced on the executors, so the driver receives one vector regardless of the number of tasks.
    """
    segment_starts = np.arange(0, size, SEGMENT_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(map_fn, batches), np.zeros(size))
        indices = np.flatnonzero(sums).astype(np.int32)
        offsets = np.searchsorted(indices, np.append(segment_starts, size)).astype(
            np.int32
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, array)
            for array in (indices, sums[indices])
        )
        yield pa.record_batch(
            [segment_starts, *list_arrays], ["start", "places", "values"]
        )

    def merge_partials(partials: pa.Table, start: int, length: int) -> np.ndarray:
        indices, values = (
            pc.list_flatten(partials[name]).to_numpy() for name in ("places", "values")
        )
        return np.bincount(indices - start, values, length).astype(float)

    def sum_segment(partials: pa.Table) -> pa.Table:
        sums = merge_partials(partials, partials["start"][0].as_py(), SEGMENT_SIZE)
        return pa.table(
            {"start": partials["start"][:1], "sums": matrix_to_vectors(sums[None])}
        )

    ship_package(df.sparkSession)
    partials = df.mapInArrow(
        sum_partition, "start BIGINT, places ARRAY<INT>, values ARRAY<DOUBLE>"
    )
    if (
        n_tasks <= DIRECT_COLLECT_MAX_TASKS
        and n_tasks * size <= DIRECT_COLLECT_MAX_VALUES
    ):
        return merge_partials(partials.toArrow(), 0, size)
    segment_sums = partials.groupBy("start").applyInArrow(
        sum_segment, "start BIGINT, sums ARRAY<DOUBLE>"
    )
    return pc.list_flatten(segment_sums.toArrow().sort_by("start")["sums"]).to_numpy()[
        :size
    ]
