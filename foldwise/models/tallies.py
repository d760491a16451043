"""Train any number of models together from aggregations over their rows.

A learner implements training as a generator. It yields an ``AggregationRequest`` when it needs sums
over its rows and is sent the result; it yields an ``Update`` to change each row's scalar state,
such as its current score. ``train`` serves the requests of all fits with one Spark job per step, so
the number of jobs does not grow with folds, seeds or targets. Executors cache the rows as chunks of
arrays between steps, and partial sums are shuffled as arrays, which avoids row-by-row conversion.

A step over a few thousand rows takes far less time than launching a Spark job. Fits that small are
therefore assigned to individual tasks, which run all their steps locally (Panda, Herbach, Basu and
Bayardo, "PLANET", 2009). A large fit can do the same for small groups of its rows by yielding a
``GroupTrainingRequest``. Local and distributed training produce the same models.
"""

import json
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import vectors_to_matrix
from foldwise.operators.sampling import uniform
from foldwise.runtime import get_shared_folder, ship_package

# Maximum number of 8-byte training values that a task holds in memory at a time.
TASK_VALUES = 1 << 22
# Per-row overhead in addition to the features, measured in values.
ROW_OVERHEAD_VALUES = 8
# Approximate number of values a task reads per pass when rows are partitioned by fit.
MAX_VALUES_PER_PASS = 1 << 22
# Groups are finalised in partitions of about this many cells.
MAX_PARTITION_CELLS = 1 << 21
# Number of cells whose sums fit in the CPU cache.
CELLS_PER_RUN = 1 << 15
# Partial sums are shuffled in blocks of this many cells.
SHUFFLE_BLOCK_CELLS = 1 << 14
# Tasks replay updates on the cached rows until this many make it worth caching the result.
UPDATES_PER_CACHE = 2
# Checkpoint the rows after this many updates so that they survive executor loss.
UPDATES_PER_CHECKPOINT = 16
# The sparse representation is faster up to this fraction of non-default values.
SPARSE_DENSITY_THRESHOLD = 0.3


class SparseBins(NamedTuple):
    """Sparse binned features: a default bin per feature (``usual``) and the non-default entries.

    Each entry in ``cell`` is encoded as ``feature_index * RowBatch.n_bins + bin``. Row ``i`` has
    ``sizes[i]`` entries, starting at offset ``firsts[i]``.
    """

    usual: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    cell: np.ndarray


@dataclass
class RowBatch:
    """A batch of rows from one fit. Each row represents ``count`` examples with total ``weight``.

    ``state`` starts at 0 and is set by updates. A ``measure`` callback may cache intermediate
    results in ``memo`` for the next call, but must handle a cache miss.
    """

    id: np.ndarray
    features: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    count: np.ndarray
    state: np.ndarray
    memo: Any = None

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build a batch from an Arrow table with matching column names."""
        numeric_cols = (
            table[name].to_numpy() for name in ("label", "weight", "count", "state")
        )
        return cls(
            table["id"].to_numpy(), vectors_to_matrix(table["features"]), *numeric_cols
        )

    @cached_property
    def n_bins(self) -> int:
        """The smallest power of two greater than every bin index, assuming binned features."""
        return 1 << int(self.features.max(initial=1)).bit_length()

    @cached_property
    def departures(self) -> SparseBins | None:
        """The features in sparse form if mostly defaults, as with indicators; otherwise None."""
        sample = np.sort(self.features[:: len(self.features) // 64 + 1], axis=0)
        default_bins = sample[len(sample) // 2]
        is_non_default = self.features != default_bins
        if (
            np.count_nonzero(is_non_default)
            > SPARSE_DENSITY_THRESHOLD * is_non_default.size
        ):
            return None
        flat_idx = np.flatnonzero(is_non_default)
        row_idx, feature_idx = np.divmod(flat_idx, len(default_bins))
        sizes = np.bincount(row_idx, minlength=len(is_non_default))
        cell = feature_idx * self.n_bins + self.features.take(flat_idx)
        cell_dtype = np.min_scalar_type(len(default_bins) * self.n_bins)
        return SparseBins(
            default_bins, sizes.cumsum() - sizes, sizes, cell.astype(cell_dtype)
        )


# Parallel arrays of cell indices, weights and amounts.
type Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


class AggregationRequest(NamedTuple):
    """A request to sum weights and amounts per cell, for ``n_groups`` groups of ``n_cells`` cells.

    ``measure`` maps rows to three arrays: cell indices in group-major order, and the weight and
    amount to add to each. ``decide`` takes a slice of groups and their two sums, one row per group,
    and reduces each to a short result row. Only those rows are collected to the driver.

    If ``keeps_highest`` is set, amounts are aggregated with max instead; empty cells get -inf.

    ``shortcut`` is an optional fast path that gives the same result when one task holds all rows.
    It receives the number of cells to aggregate at a time.
    """

    n_groups: int
    n_cells: int
    measure: Callable[[RowBatch], Entries]
    decide: Callable[[slice, np.ndarray, np.ndarray], np.ndarray]
    keeps_highest: bool = False
    shortcut: Callable[[RowBatch, int], np.ndarray] | None = None

    @property
    def part_cells(self) -> int:
        """Number of cells per partition. A partition is a contiguous range of whole groups."""
        return max(1, MAX_PARTITION_CELLS // self.n_cells) * self.n_cells

    @property
    def n_parts(self) -> int:
        """Number of partitions needed to cover all groups."""
        return math.ceil(self.n_groups * self.n_cells / self.part_cells)

    def runs(self, max_cells: int) -> list[slice]:
        """Split the groups into slices of at most ``max_cells`` cells, but at least one group."""
        step = max(1, max_cells // self.n_cells)
        end = self.n_groups
        return [slice(start, min(start + step, end)) for start in range(0, end, step)]

    def no_sums(self, groups: slice) -> np.ndarray:
        """Create empty weight and amount accumulators for every cell in ``groups``."""
        sums = np.zeros((2, groups.stop - groups.start, self.n_cells))
        if self.keeps_highest:
            sums[1] = -np.inf
        return sums

    def added(self, sums: np.ndarray, entries: Entries) -> np.ndarray:
        """Accumulate ``entries`` into ``sums`` in place. Cell indices are relative to ``sums``."""
        cells, weights, amounts = entries
        np.add.at(sums[0].ravel(), cells, weights)
        (np.maximum if self.keeps_highest else np.add).at(
            sums[1].ravel(), cells, amounts
        )
        return sums

    def _per_cell(
        self, size: int, cells: np.ndarray, weights: np.ndarray, amounts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self.keeps_highest:
            aggregated = np.full(size, -np.inf)
            np.maximum.at(aggregated, cells, amounts)
        else:
            aggregated = np.bincount(cells, amounts, size)
        return np.asarray(np.bincount(cells, weights, size), float), np.asarray(
            aggregated, float
        )

    def merged(self, cells: np.ndarray, *values: np.ndarray) -> Entries:
        """Combine the entries into one per non-empty cell, sorted by cell index."""
        if (size := self.n_groups * self.n_cells) <= 4 * len(cells):
            weights, amounts = self._per_cell(size, cells, *values)
            empty_value = -np.inf if self.keeps_highest else 0
            cells = np.flatnonzero((weights != 0) | (amounts != empty_value))
            return cells, weights[cells], amounts[cells]
        cells, inverse = np.unique(cells, return_inverse=True)
        return cells, *self._per_cell(len(cells), inverse, *values)

    def decide_part(
        self, part: int, cells: np.ndarray, *values: np.ndarray
    ) -> np.ndarray:
        """Compute the result for one partition's groups, given all entries for its cells."""
        groups_per_part = self.part_cells // self.n_cells
        groups = slice(
            part * groups_per_part, min((part + 1) * groups_per_part, self.n_groups)
        )
        local_cells = cells - part * self.part_cells if part else cells
        size = groups.stop - groups.start
        sums = self._per_cell(size * self.n_cells, local_cells, *values)
        return self.decide(groups, *(array.reshape(size, -1) for array in sums))

    def answer(self, rows: RowBatch) -> np.ndarray:
        """Evaluate the request locally, treating ``rows`` as the complete dataset."""
        if self.shortcut:
            return self.shortcut(rows, min(CELLS_PER_RUN, MAX_PARTITION_CELLS))
        if self.n_parts == 1:
            return self.decide_part(0, *self.measure(rows))
        sums = self.merged(*self.measure(rows))
        offsets = np.searchsorted(sums[0], np.arange(1, self.n_parts) * self.part_cells)
        partitions = zip(*(np.split(column, offsets) for column in sums), strict=True)
        return np.vstack(
            [
                self.decide_part(part, *entries)
                for part, entries in enumerate(partitions)
            ]
        )


class GroupTrainingRequest(NamedTuple):
    """A request to train one model per group of rows. Each of the ``sizes`` must fit in one task.

    ``divide`` splits rows into group indices, each paired with its features, labels and weights.
    ``start`` creates a group's training generator. The result is the list of trained models.
    """

    sizes: Sequence[int]
    divide: Callable[[RowBatch], Iterator[tuple[int, tuple[np.ndarray, ...]]]]
    start: Callable[[int], Generator]


# Returns the new ``state`` for a batch of rows.
type Update = Callable[[RowBatch], np.ndarray]
type Training[M] = Generator[AggregationRequest | GroupTrainingRequest | Update, Any, M]


def sum_over_rows(
    size: int, map_fn: Callable[[RowBatch], np.ndarray]
) -> Training[np.ndarray]:
    """Sum the vectors that ``map_fn`` returns for each batch of rows."""

    def to_entries(rows: RowBatch) -> tuple[np.ndarray, ...]:
        return np.arange(size), np.ravel(map_fn(rows)), np.zeros(size)

    return (
        yield AggregationRequest(1, size, to_entries, lambda _, sums, _amounts: sums)
    )[0]


def run_in_tasks[R](
    table: DataFrame, jobs: Sequence[tuple[int, Callable[[pa.Table], R]]]
) -> list[R]:
    """Run each job on its fit's rows, sorted by ``id``. The rows must fit in one task's memory.

    A fit's jobs are distributed across several tasks if cores would otherwise be idle.
    """
    if not jobs:
        return []
    spark = table.sparkSession
    jobs_by_fit = defaultdict(list)
    for job_id, (fit, _) in enumerate(jobs):
        jobs_by_fit[fit].append(job_id)
    max_tasks_per_fit = math.ceil(
        2 * spark.sparkContext.defaultParallelism / len(jobs_by_fit)
    )
    jobs_by_task = []
    tasks_by_fit = [[] for _ in range(max(jobs_by_fit) + 1)]
    for fit, job_ids in jobs_by_fit.items():
        for offset in range(min(max_tasks_per_fit, len(job_ids))):
            tasks_by_fit[fit].append(len(jobs_by_task))
            jobs_by_task.append(job_ids[offset::max_tasks_per_fit])

    def run_jobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.Table.from_batches(batches).sort_by("id")
            for job_id in jobs_by_task[rows["task"][0].as_py()]:
                result = pickle.dumps(jobs[job_id][1](rows))
                yield pa.record_batch({"job": [job_id], "result": [result]})

    ship_package(spark)
    task_ids = F.get(
        F.from_json(F.lit(json.dumps(tasks_by_fit)), "array<array<int>>"), "fit"
    )
    partitioned = table.withColumn("task", F.explode(task_ids)).repartitionById(
        len(jobs_by_task), "task"
    )
    results = (
        partitioned.mapInArrow(run_jobs, "job BIGINT, result BINARY")
        .toArrow()
        .sort_by("job")
    )
    return [pickle.loads(result.as_buffer()) for result in results["result"]]


def train_locally[M](rows: RowBatch, training: Training[M]) -> M:
    """Run a training generator with ``rows`` as the complete dataset and return its model."""
    result = None
    try:
        while True:
            step = training.send(result)
            if isinstance(step, AggregationRequest):
                result = step.answer(rows)
            else:
                rows.state, result = step(rows), None
    except StopIteration as stop:
        return stop.value


def _train_on_table[M](start: Callable[[], Training[M]], table: pa.Table) -> M:
    return train_locally(RowBatch.of(table), start())


# A batch of rows from one fit, as (fit, first row id, rows).
type Chunk = tuple[int, int, RowBatch]


def _to_chunk_rdd(table: DataFrame) -> RDD[Chunk]:
    def split_by_fit(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combined = pa.Table.from_batches(buffer)
        fits = combined["fit"].to_numpy()
        for fit in np.unique(fits).tolist():
            rows = RowBatch.of(combined.filter(fits == fit))
            # Compute the sparse form of binned features once and cache it with the chunk.
            rows.departures = (
                rows.departures if rows.features.dtype == np.uint8 else None
            )
            yield pa.record_batch({"chunk": [pickle.dumps((fit, rows.id[0], rows))]})

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(buffered.nbytes for buffered in buffer) >= TASK_VALUES // 2:
                yield from split_by_fit(buffer)
                buffer = []
        if buffer:
            yield from split_by_fit(buffer)

    return table.mapInArrow(build_chunks, "chunk BINARY").rdd.map(
        lambda row: pickle.loads(row.chunk)
    )


def _apply_updates(
    updates: Mapping[int, Sequence[Update]], chunks: Iterable[Chunk]
) -> Iterator[Chunk]:
    """Apply pending updates to each chunk, dropping chunks whose fit is not in ``updates``."""
    for fit, first_id, rows in chunks:
        if fit in updates:
            for update in updates[fit]:
                rows.state = update(rows)
            yield fit, first_id, rows


def _aggregate_partition(
    chunks: Iterable[Chunk], asked: Sequence[tuple[int, AggregationRequest]]
) -> Iterator[tuple[int, Entries]]:
    """Combine entries map-side per request, flushing at ``MAX_PARTITION_CELLS`` entries."""
    buffer, n_buffered = {}, 0
    for chunk_fit, _, rows in chunks:
        for request_id, (fit, request) in enumerate(asked):
            if fit != chunk_fit:
                continue
            entries = request.merged(*request.measure(rows))
            if previous := buffer.get(request_id):
                entries = request.merged(
                    *map(np.concatenate, zip(previous, entries, strict=True))
                )
                n_buffered -= len(previous[0])
            buffer[request_id], n_buffered = entries, n_buffered + len(entries[0])
            if n_buffered >= MAX_PARTITION_CELLS:
                yield from buffer.items()
                buffer, n_buffered = {}, 0
    yield from buffer.items()


def _assign_tasks[K](sizes: Mapping[K, int], target_size: int) -> dict[K, int]:
    """Assign keys to tasks in order. Each task stays below ``target_size`` until its last key."""
    offsets = np.cumsum([0, *sizes.values()])[:-1]
    _, task_ids = np.unique(offsets // target_size, return_inverse=True)
    return dict(zip(sizes, task_ids.tolist(), strict=True))


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast to uint8 or float32 where lossless, to reduce shuffle size."""
    for dtype in (np.uint8, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            if ((converted := values.astype(dtype)) == values).all():
                return converted
    return values


def _answers(
    chunks: RDD[Chunk], asked: Sequence[tuple[int, AggregationRequest]]
) -> list[np.ndarray]:
    """Run the aggregation requests of several fits in one shuffle, delta-encoding cell indices."""
    group_slices = {
        (request_id, part): groups
        for request_id, (_, request) in enumerate(asked)
        for part, groups in enumerate(request.runs(MAX_PARTITION_CELLS))
    }
    sizes = {
        key: (groups.stop - groups.start) * asked[key[0]][1].n_cells
        for key, groups in group_slices.items()
    }
    task_by_key = _assign_tasks(sizes, MAX_PARTITION_CELLS)

    def map_partition(partition: Iterable[Chunk]) -> Iterator[tuple[tuple, Entries]]:
        for request_id, (cells, weights, amounts) in _aggregate_partition(
            partition, asked
        ):
            request = asked[request_id][1]
            offsets = np.searchsorted(
                cells, np.arange(request.n_parts + 1) * request.part_cells
            )
            for part, (part_start, part_end) in enumerate(pairwise(offsets)):
                for start in range(part_start, part_end, SHUFFLE_BLOCK_CELLS):
                    block_slice = slice(
                        start, min(start + SHUFFLE_BLOCK_CELLS, part_end)
                    )
                    deltas = np.diff(
                        cells[block_slice], prepend=part * request.part_cells
                    )
                    block = deltas, weights[block_slice], amounts[block_slice]
                    yield (request_id, part), tuple(map(_downcast, block))

    def reduce_partition(
        task_id: int, blocks: Iterable[tuple[tuple, Entries]]
    ) -> Iterator[tuple]:
        requests = {
            key: asked[key[0]][1] for key in group_slices if task_by_key[key] == task_id
        }
        sums = {
            key: request.no_sums(group_slices[key]) for key, request in requests.items()
        }
        for key, (deltas, *values) in blocks:
            entries = deltas.astype(np.int64).cumsum(), *(
                value.astype(float) for value in values
            )
            requests[key].added(sums[key], entries)
        return (
            (key, request.decide(group_slices[key], *sums[key]))
            for key, request in requests.items()
        )

    partitioned = chunks.mapPartitions(map_partition).partitionBy(
        max(task_by_key.values()) + 1, task_by_key.get
    )
    results = partitioned.mapPartitionsWithIndex(reduce_partition).collectAsMap()
    return [
        np.vstack([results[request_id, part] for part in range(request.n_parts)])
        for request_id, (_, request) in enumerate(asked)
    ]


def _run_group_training(
    chunks: RDD[Chunk], asked: Sequence[tuple[int, GroupTrainingRequest]]
) -> list[list]:
    """Run the group training requests of several fits in one shuffle."""
    sizes = {
        (request_id, group): size
        for request_id, (_, request) in enumerate(asked)
        for group, size in enumerate(request.sizes)
    }
    task_by_key = _assign_tasks(sizes, max(sizes.values()) // 2 + 1)

    def split_by_group(chunk: Chunk) -> Iterator[tuple[int, bytes]]:
        chunk_fit, first_id, rows = chunk
        for request_id, (fit, request) in enumerate(asked):
            for group, (features, *numeric_cols) in (
                request.divide(rows) if fit == chunk_fit else ()
            ):
                columns = features, *map(_downcast, numeric_cols)
                yield task_by_key[request_id, group], pickle.dumps(
                    ((request_id, group), first_id, columns)
                )

    def train_groups(blocks: Iterable[tuple[int, bytes]]) -> Iterator[tuple]:
        sorted_blocks = sorted(
            (pickle.loads(payload) for _, payload in blocks), key=itemgetter(0, 1)
        )
        for (request_id, group), group_blocks in groupby(sorted_blocks, itemgetter(0)):
            features, *numeric_cols = map(
                np.concatenate, zip(*map(itemgetter(2), group_blocks), strict=True)
            )
            ids = np.arange(len(features))
            columns = (features, *(col.astype(float) for col in numeric_cols))
            rows = RowBatch(ids, *columns, np.ones_like(ids), np.zeros(len(ids)))
            yield (request_id, group), train_locally(
                rows, asked[request_id][1].start(group)
            )

    blocks = chunks.flatMap(split_by_group).toDF("task INT, piece BINARY")
    partitioned = blocks.repartitionById(max(task_by_key.values()) + 1, "task")
    models = partitioned.rdd.mapPartitions(train_groups).collectAsMap()
    return [
        [models[request_id, group] for group in range(len(request.sizes))]
        for request_id, (_, request) in enumerate(asked)
    ]


def _train_in_passes[M](
    table: DataFrame, trainings: Sequence[tuple[int, Training[M]]]
) -> list[M]:
    models, updates = {}, defaultdict(list)

    def get_next_requests(
        results: Mapping[int, Any],
    ) -> dict[int, tuple[int, AggregationRequest | GroupTrainingRequest]]:
        requests = {}
        for index, result in results.items():
            fit, training = trainings[index]
            try:
                step = training.send(result)
                while not isinstance(step, AggregationRequest | GroupTrainingRequest):
                    updates[fit].append(step)
                    step = next(training)
                requests[index] = fit, step
            except StopIteration as stop:
                models[index] = stop.value
        return requests

    requests = get_next_requests(dict.fromkeys(range(len(trainings))))
    cached_rdds, updates_since_checkpoint = [], 0

    def persist_chunks(chunks: RDD[Chunk]) -> None:
        cached_rdds.append(chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    try:
        while requests:
            pending_updates = {fit: tuple(updates[fit]) for fit, _ in requests.values()}
            if not cached_rdds:
                persist_chunks(
                    _to_chunk_rdd(table.filter(F.col("fit").isin(*pending_updates)))
                )
            chunks = cached_rdds[-1].mapPartitions(
                partial(_apply_updates, pending_updates)
            )
            if (
                n_updates := max(map(len, pending_updates.values()))
            ) >= UPDATES_PER_CACHE:
                persist_chunks(chunks)
                updates.clear()
                updates_since_checkpoint += n_updates
                if updates_since_checkpoint >= UPDATES_PER_CHECKPOINT:
                    get_shared_folder(table.sparkSession)
                    chunks.checkpoint()
                    updates_since_checkpoint = 0
            # Defer group training until no aggregations remain, so that its tasks run in parallel.
            agg_indices = [
                index
                for index, (_, step) in requests.items()
                if isinstance(step, AggregationRequest)
            ]
            indices, handler = (
                (agg_indices, _answers)
                if agg_indices
                else (list(requests), _run_group_training)
            )
            results = handler(chunks, [requests.pop(index) for index in indices])
            requests |= get_next_requests(dict(zip(indices, results, strict=True)))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for chunks in cached_rdds:
            chunks.unpersist()
    return [models[index] for index in range(len(trainings))]


def lookup_by_fit(values_by_fit: Mapping[int, int]) -> Column:
    """Build a column that maps each row's ``fit`` to its integer in ``values_by_fit``."""
    return F.expr(
        f"map({', '.join(f'{fit:d}, {n:d}L' for fit, n in values_by_fit.items())})[fit]"
    )


class FitTable(NamedTuple):
    """Rows with ``fit`` and the ``RowBatch`` columns except ``state``, plus row counts per fit.

    Training may expand each row's features into ``derived_width`` values.
    """

    rows: DataFrame
    sizes: Mapping[int, int]
    width: int
    feature_bytes: int = 8
    derived_width: int = 0

    @property
    def task_rows(self) -> int:
        """Maximum number of rows that one task may hold in memory."""
        n_bytes = max(self.width * self.feature_bytes, 8 * self.derived_width)
        return 8 * TASK_VALUES // (n_bytes + 8 * ROW_OVERHEAD_VALUES)

    def by_fit(self) -> Self:
        """Repartition by fit so that each task reads few fits and emits few partial sums."""
        if max(self.sizes.values(), default=0) <= self.task_rows:
            return self
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        row_counts = self.sizes.values()
        n_tasks = cores * math.ceil(
            sum(row_counts)
            * (self.width + ROW_OVERHEAD_VALUES)
            / MAX_VALUES_PER_PASS
            / cores
        )
        offsets = dict(zip(self.sizes, accumulate(row_counts, initial=0)))
        position = lookup_by_fit(offsets) + uniform("id", 0) * lookup_by_fit(self.sizes)
        partitioned = self.rows.repartitionById(
            n_tasks, (position * n_tasks / sum(row_counts)).cast("int")
        )
        return self._replace(rows=partitioned.sortWithinPartitions("fit", "id"))

    def train[M](
        self, jobs: Sequence[tuple[int, Callable[[], Training[M]]]]
    ) -> list[M]:
        """Train one model for each (fit, training generator factory) pair in ``jobs``.

        Several jobs may share a fit only if they yield no updates.
        """
        table = self.rows.withColumn("state", F.lit(0.0))
        ship_package(table.sparkSession)
        is_small = {fit: size <= self.task_rows for fit, size in self.sizes.items()}
        local_jobs = [
            (fit, partial(_train_on_table, start))
            for fit, start in jobs
            if is_small[fit]
        ]
        distributed_jobs = [(fit, start()) for fit, start in jobs if not is_small[fit]]
        models = {
            True: iter(run_in_tasks(table, local_jobs)),
            False: iter(_train_in_passes(table, distributed_jobs)),
        }
        return [next(models[is_small[fit]]) for fit, _ in jobs]

    def train_each[M](self, start: Callable[[], Training[M]]) -> dict[int, M]:
        """Run the same training on every fit and return the models keyed by fit."""
        return dict(
            zip(
                self.sizes,
                self.train([(fit, start) for fit in self.sizes]),
                strict=True,
            )
        )
