"""Level-wise decision tree training on binned rows, with one histogram aggregation per level.

The aggregation sums weight and weighted target by node, feature and bin, and selects each node's
best split. Forests, gradient boosting and AdaBoost differ only in their weights and targets.

At deep levels the histograms are larger than the rows they summarise. A node with few enough rows
can therefore be deferred: its rows are shuffled once to a task that grows its entire subtree.

A task that holds all rows builds histograms only for the smaller child of a large node, and derives
the sibling's by subtraction. Within a task, weight and weighted target are packed into the real and
imaginary parts of a complex number, so that a single pass sums both.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np

from foldwise.arrays import splitmix64_mix
from foldwise.models.binning import N_BINS
from foldwise.models.tallies import (
    Entries,
    GroupTrainingRequest,
    RowBatch,
    AggregationRequest,
    Training,
)

IMPURITIES = ("variance", "gini", "entropy")
# Relative differences below this may be caused by floating-point summation order alone.
ROUNDING_TOLERANCE = 1e-9
# No bin exceeds this threshold, so a row that reaches a leaf stays there.
LEAF_CUT = 255
MAX_VISITS_PER_BATCH = 1 << 18
# Number of histogram entries per chunk, sized to fit in the CPU cache.
ENTRIES_PER_CHUNK = 1 << 15

# Returns a batch's sample weights, shaped (n_trees, n_rows), and its targets.
type Weigh = Callable[[RowBatch], tuple[np.ndarray, np.ndarray]]


class Trees(NamedTuple):
    """A tree ensemble stored as flat arrays with one entry per node.

    A row moves from a node to its left ``child``, or to ``child + 1`` if its bin for ``feature``
    exceeds the threshold ``cut``. A leaf is its own child.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def joined(cls, ensembles: Sequence[Self]) -> Self:
        """Concatenate ensembles in order, offsetting their node indices."""
        offsets = np.cumsum(
            [0, *(len(trees.child) for trees in ensembles[:-1])]
        ).tolist()
        shifted = (
            trees._replace(roots=trees.roots + offset, child=trees.child + offset)
            for trees, offset in zip(ensembles, offsets, strict=True)
        )
        *arrays, depths = zip(*shifted, strict=True)
        return cls(*map(np.concatenate, arrays), max(depths))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in each tree."""
        node = np.tile(self.roots, (len(bins), 1))
        offsets = np.arange(len(bins)) * bins.shape[1]
        for _ in range(self.depth):
            feature_bins = bins.take(offsets[:, None] + self.feature.take(node))
            node = self.child.take(node) + (feature_bins > self.cut.take(node))
        return node

    def combined(
        self, bins: np.ndarray, combine: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply ``combine`` to each row's leaf values across all trees, in chunks of rows."""
        step = max(1, MAX_VISITS_PER_BATCH // len(self.roots))
        chunks = (
            bins[start : start + step] for start in range(0, max(len(bins), 1), step)
        )
        return np.concatenate(
            [combine(self.value[self.leaves(chunk)]) for chunk in chunks]
        )

    def __call__(self, bins: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values."""
        return self.combined(bins, lambda values: values.sum(axis=1))


class Splits(NamedTuple):
    """The best split of each open node. A ``gain`` of 0 means that no split was found."""

    gain: np.ndarray
    choice: np.ndarray
    cut: np.ndarray
    left_mean: np.ndarray
    right_mean: np.ndarray
    mean: np.ndarray


def _entropy(weight: np.ndarray, mean: np.ndarray) -> np.ndarray:
    p1 = mean.clip(1e-300, 1)
    p0 = (1 - mean).clip(1e-300, 1)
    return -weight * (p1 * np.log(p1) + p0 * np.log(p0))


def _pack_pairs(weights: np.ndarray, weighted_targets: np.ndarray) -> np.ndarray:
    pairs = np.empty(weights.shape, complex)
    pairs.real, pairs.imag = weights, weighted_targets
    return pairs


def _sample_random_cuts(tickets: np.ndarray, is_nonempty: np.ndarray) -> np.ndarray:
    """Sample a histogram cell per node and feature in [lowest, highest) of its non-empty bins."""
    _, n_candidates, n_bins = is_nonempty.shape
    is_nonempty = is_nonempty.reshape(-1, n_bins)
    low = is_nonempty.argmax(axis=1)
    high = n_bins - 1 - is_nonempty[:, ::-1].argmax(axis=1)
    choices = np.arange(n_candidates, dtype=np.uint64)
    random_bits = (
        splitmix64_mix(splitmix64_mix(~tickets)[:, None] + choices).ravel() >> 32
    ).astype(np.int64)
    return np.arange(len(low)) * n_bins + low + (random_bits * (high - low) >> 32)


def _find_best_splits(
    impurity: str, tickets: np.ndarray | None, nodes: slice, sums: np.ndarray
) -> np.ndarray:
    """Find each node's best split from histograms indexed by node, feature and bin.

    Returns one column per ``Splits`` field. Ties go to the first candidate. Given per-node seeds
    (``tickets``), one random threshold is evaluated per feature. Otherwise all thresholds are
    evaluated, and the best is placed midway through any empty bins between the two sides.
    """
    (n_nodes, _, n_bins), n_cells = sums.shape, sums[0].size
    cumulative = sums.cumsum(axis=2).ravel()
    node_totals = cumulative[n_bins - 1 :: n_cells]
    best = np.zeros((n_nodes, len(Splits._fields)))
    with np.errstate(invalid="ignore"):
        best[:, -1] = node_totals.imag / node_totals.real

    is_random = tickets is not None
    is_nonempty = sums.real > 0
    candidates = (
        _sample_random_cuts(tickets[nodes], is_nonempty)
        if is_random
        else np.flatnonzero(is_nonempty)
    )
    left_sums, totals = cumulative.take(candidates), cumulative.take(
        candidates | n_bins - 1
    )
    right_sums = totals - left_sums
    valid = np.flatnonzero(
        np.minimum(left_sums.real, right_sums.real) > ROUNDING_TOLERANCE * totals.real
    )
    if not len(valid):
        return best
    cell, left_sums, right_sums, totals = (
        arr.take(valid) for arr in (candidates, left_sums, right_sums, totals)
    )
    node = cell // n_cells
    w_left = left_sums.real
    w_right = right_sums.real
    w_total = totals.real
    left_mean = left_sums.imag / w_left
    right_mean = right_sums.imag / w_right
    if impurity == "entropy":
        parent_entropy = _entropy(node_totals.real, best[:, -1]).take(node)
        gain = (
            parent_entropy
            - (_entropy(w_left, left_mean) + _entropy(w_right, right_mean))
        ).clip(0)
    else:
        gain = w_left * w_right / w_total * (left_mean - right_mean) ** 2
    gain *= np.abs(left_mean - right_mean) > ROUNDING_TOLERANCE * np.abs(
        left_mean + right_mean
    )

    max_gain = np.zeros(n_nodes)
    np.maximum.at(max_gain, node, gain)
    tied = np.flatnonzero(gain >= (max_gain * (1 - ROUNDING_TOLERANCE)).take(node))
    best_idx = tied[np.diff(node[tied], prepend=-1) > 0]
    last_left = (
        cell[best_idx]
        if is_random
        else (cell[best_idx] + candidates[valid[best_idx] + 1] - 1) // 2
    )
    choice, cut = np.divmod(last_left % n_cells, n_bins)
    best[node[best_idx], :-1] = np.transpose(
        [gain[best_idx], choice, cut, left_mean[best_idx], right_mean[best_idx]]
    )
    return best


class _LevelRouting(NamedTuple):
    """A level's splits. ``onward`` holds two next-level indices per open node, -1 for a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    onward: np.ndarray


class _NodeAssignments(NamedTuple):
    """Row-to-node assignments, each with its weight and weighted target packed into ``pair``."""

    node: np.ndarray
    row: np.ndarray
    pair: np.ndarray

    def part(self, span: slice) -> Self:
        """Return a slice of the assignments."""
        return self._make(arr[span] for arr in self)

    def taken(self, places: np.ndarray) -> Self:
        """Return the assignments at the given indices."""
        return self._make(arr.take(places) for arr in self)

    def at_sides(self, level: _LevelRouting, bins: np.ndarray) -> Self:
        """Apply the splits, assigning rows to ``2 * node`` (left) or ``2 * node + 1`` (right)."""
        feature_bins = bins.take(
            self.row * bins.shape[1] + level.feature.take(self.node)
        )
        return self._replace(
            node=(self.node << 1) + (feature_bins > level.cut.take(self.node))
        )

    def moved_on(self, level: _LevelRouting) -> Self:
        """Map the output of ``at_sides`` to the next level's open nodes, dropping leaf rows."""
        routed = self._replace(node=level.onward.take(self.node))
        return (
            routed
            if level.onward.min() >= 0
            else routed.taken(np.flatnonzero(routed.node >= 0))
        )


def _route_to_open_nodes(
    weigh: Weigh, levels: Sequence[_LevelRouting], rows: RowBatch
) -> _NodeAssignments:
    """Route rows to the open nodes, cached in ``rows.memo`` with a slot for their histograms."""
    if rows.memo is None or rows.memo[0] is not weigh:
        weights, targets = weigh(rows)
        sampled = np.flatnonzero(weights != 0)
        node = sampled // len(targets)
        weight = weights.take(sampled)
        row = sampled - node * len(targets)
        pair = _pack_pairs(weight, weight * targets.take(row))
        rows.memo = weigh, 0, _NodeAssignments(node, row, pair), None
    _, cached_depth, assignments, _ = rows.memo
    for level in levels[cached_depth:]:
        assignments = assignments.at_sides(level, rows.features).moved_on(level)
    if cached_depth < len(levels):
        rows.memo = weigh, len(levels), assignments, None
    return assignments


def _histogram_cell_indices(
    rows: RowBatch, choices: np.ndarray | None, arrivals: _NodeAssignments, n_bins: int
) -> np.ndarray:
    """Return flat histogram indices, shaped (candidate features, assignments)."""
    bins = rows.features
    width = rows.features.shape[1]
    if choices is None:
        feature_bins = bins.take(arrivals.row, axis=0).T
    else:
        indices = choices.T.astype(np.int64, order="C").take(arrivals.node, axis=1)
        feature_bins = bins.take(np.add(indices, arrivals.row * width, out=indices))
    cells = (np.arange(len(feature_bins)) * n_bins)[:, None] + arrivals.node * (
        len(feature_bins) * n_bins
    )
    return np.add(cells, feature_bins, out=cells)


def _entries_per_row(rows: RowBatch) -> int:
    """Estimate how many entries per row must be read to build histograms for all features."""
    n_rows, width = rows.features.shape
    return len(rows.departures.cell) // n_rows + 1 if rows.departures else width


def _pieces(
    arrivals: _NodeAssignments, entries_per_row: int
) -> Iterator[_NodeAssignments]:
    step = max(1, ENTRIES_PER_CHUNK // entries_per_row)
    return (
        arrivals.part(slice(i, i + step)) for i in range(0, len(arrivals.row), step)
    )


def _build_sparse_histograms(
    rows: RowBatch, n_nodes: int, arrivals: _NodeAssignments
) -> np.ndarray:
    """Sum only non-default bins, then derive each feature's default bin from the node total."""
    default_bins, row_offsets, row_sizes, sparse_cells = rows.departures
    sums = np.zeros((n_nodes, len(default_bins), rows.n_bins), complex)
    counts = np.zeros(sums.shape[:2], np.int64)
    node_totals = np.zeros(n_nodes, complex)
    for node, row, pair in _pieces(arrivals, _entries_per_row(rows)):
        sizes = row_sizes.take(row)
        indices = (row_offsets.take(row) - sizes.cumsum() + sizes).repeat(sizes)
        indices += np.arange(len(indices))
        cells = (node * sums[0].size).repeat(sizes)
        cells += sparse_cells.take(indices)
        np.add.at(sums.ravel(), cells, pair.repeat(sizes))
        np.add.at(counts.ravel(), cells >> rows.n_bins.bit_length() - 1, 1)
        np.add.at(node_totals, node, pair)
    has_defaults = counts < np.bincount(arrivals.node, minlength=n_nodes)[:, None]
    default_sums = np.where(has_defaults, node_totals[:, None] - sums.sum(axis=2), 0)
    sums[:, np.arange(len(default_bins)), default_bins] = default_sums
    return sums


def _sums(
    rows: RowBatch, choices: np.ndarray | None, n_nodes: int, arrivals: _NodeAssignments
) -> np.ndarray:
    """Build histograms of the packed pairs, indexed by node, candidate feature and bin."""
    if choices is None and rows.departures:
        return _build_sparse_histograms(rows, n_nodes, arrivals)
    n_candidates = (rows.features if choices is None else choices).shape[1]
    sums = np.zeros((n_nodes, n_candidates, rows.n_bins), complex)
    for chunk in _pieces(arrivals, n_candidates):
        cells = _histogram_cell_indices(rows, choices, chunk, rows.n_bins)
        np.add.at(sums.ravel(), cells.ravel(), np.tile(chunk.pair, n_candidates))
    return sums


def _build_histograms(
    weigh: Weigh,
    levels: Sequence[_LevelRouting],
    choices: np.ndarray | None,
    n_nodes: int,
    rows: RowBatch,
) -> Entries:
    """Return a batch's histogram entries for a level, pre-aggregated unless mostly empty."""
    assignments = _route_to_open_nodes(weigh, levels, rows)
    if n_nodes * rows.n_bins > 4 * len(assignments.row):
        cells = _histogram_cell_indices(rows, choices, assignments, N_BINS)
        pairs = np.tile(assignments.pair, len(cells))
    else:
        sums = _sums(rows, choices, n_nodes, assignments)
        nonzero = np.flatnonzero(sums != 0)
        cells = nonzero + nonzero // rows.n_bins * (N_BINS - rows.n_bins)
        pairs = sums.take(nonzero)
    return cells.ravel(), pairs.real, pairs.imag


def _histograms_by_subtraction(
    rows: RowBatch,
    level: _LevelRouting,
    parents: np.ndarray,
    child_assignments: _NodeAssignments,
) -> np.ndarray:
    """Build histograms for open children, deriving each larger child as parent minus sibling."""
    sizes = np.bincount(child_assignments.node, minlength=len(level.onward)).reshape(
        -1, 2
    )
    has_open_child = (level.onward.reshape(-1, 2) >= 0).any(axis=1, keepdims=True)
    is_scanned = ((sizes.argmin(axis=1)[:, None] == [0, 1]) & has_open_child).ravel()
    smaller = child_assignments.taken(
        np.flatnonzero(is_scanned.take(child_assignments.node))
    )
    smaller_sums = _sums(
        rows, None, len(sizes), smaller._replace(node=smaller.node >> 1)
    )
    open_children = np.flatnonzero(level.onward >= 0)
    sums = smaller_sums[open_children >> 1]
    is_derived = ~is_scanned[open_children]
    derived_sums = parents[open_children[is_derived] >> 1] - sums[is_derived]
    sums[is_derived] = np.where(derived_sums.real > 0, derived_sums, 0)
    return sums


def _sums_of_all_features(
    weigh: Weigh,
    levels: Sequence[_LevelRouting],
    n_nodes: int,
    n_candidates: int,
    rows: RowBatch,
) -> np.ndarray | None:
    """Return a level's histograms for all features while subtraction beats a full scan, else None.

    Subtraction requires integer weights, as only those leave an empty bin at exactly 0.
    """
    assignments = _route_to_open_nodes(weigh, levels[:-1], rows)
    parents = rows.memo[-1]
    n_cells = n_nodes * rows.features.shape[1] * rows.n_bins
    n_entries = len(assignments.row) * min(n_candidates, _entries_per_row(rows))
    if _entries_per_row(rows) > 2 * n_candidates or n_entries < max(
        2 * n_cells, ENTRIES_PER_CHUNK
    ):
        return None
    if not levels:
        if (
            assignments.pair.real.round() != assignments.pair.real
        ).any() or not np.isfinite(assignments.pair.sum()):
            return None
        rows.memo = weigh, 0, assignments, _sums(rows, None, n_nodes, assignments)
    elif parents is not None:
        child_assignments = assignments.at_sides(levels[-1], rows.features)
        sums = _histograms_by_subtraction(rows, levels[-1], parents, child_assignments)
        rows.memo = weigh, len(levels), child_assignments.moved_on(levels[-1]), sums
    return rows.memo[-1]


def _find_splits_locally(
    weigh: Weigh,
    levels: Sequence[_LevelRouting],
    choices: np.ndarray | None,
    n_nodes: int,
    decide: Callable[[slice, np.ndarray], np.ndarray],
    rows: RowBatch,
    run_cells: int,
) -> np.ndarray:
    """Find a level's splits with ``decide`` when one batch holds all training rows."""
    n_candidates = (rows.features if choices is None else choices).shape[1]
    if (
        sums := _sums_of_all_features(weigh, levels, n_nodes, n_candidates, rows)
    ) is not None:
        candidate_sums = (
            sums if choices is None else sums[np.arange(n_nodes)[:, None], choices]
        )
        return decide(slice(None), candidate_sums)

    assignments = _route_to_open_nodes(weigh, levels, rows)
    step = max(1, run_cells // (n_candidates * rows.n_bins))
    if n_nodes <= step:
        return decide(slice(None), _sums(rows, choices, n_nodes, assignments))
    node_to_chunk = (np.arange(n_nodes) // step).astype(
        np.min_scalar_type(n_nodes // step)
    )
    chunk_ids = node_to_chunk.take(assignments.node)
    splits = []
    assignments = assignments.taken(chunk_ids.argsort(kind="stable"))
    rows.memo = weigh, len(levels), assignments, None
    ends = (
        np.bincount(chunk_ids, minlength=int(node_to_chunk[-1]) + 1).cumsum().tolist()
    )
    for offset, start, end in zip(range(0, n_nodes, step), [0, *ends], ends):
        nodes = slice(offset, min(offset + step, n_nodes))
        chunk = assignments.part(slice(start, end))
        chunk_args = nodes.stop - offset, chunk._replace(node=chunk.node - offset)
        splits.append(
            decide(
                nodes,
                _sums(rows, None if choices is None else choices[nodes], *chunk_args),
            )
        )
    return np.vstack(splits)


def _splits_from_histograms(
    decide: Callable[[slice, np.ndarray], np.ndarray], nodes: slice, *sums: np.ndarray
) -> np.ndarray:
    return decide(nodes, _pack_pairs(*sums).reshape(len(sums[0]), -1, N_BINS))


def tree_seeds(seed: int, tree_indices: Sequence[int]) -> np.ndarray:
    """Derive one seed per tree, which determines all randomness in that tree."""
    return splitmix64_mix(
        splitmix64_mix(np.array([seed]).view(np.uint64) + 1)
        + np.array(tree_indices, np.uint64)
    )


def _sample_features(tickets: np.ndarray, width: int, n_candidates: int) -> np.ndarray:
    sort_keys = splitmix64_mix(
        tickets[:, None] ^ splitmix64_mix(np.arange(1, width + 1, dtype=np.uint64))
    )
    return sort_keys.argsort(axis=1)[:, :n_candidates].astype(np.int32)


class _PendingNode(NamedTuple):
    """A deferred node whose subtree has not been grown yet."""

    node: int
    tree: int
    ticket: int
    n_rows: int
    level: int


def _with_row_counts(
    request: AggregationRequest, weigh: Weigh, levels: Sequence[_LevelRouting]
) -> AggregationRequest:
    """Add each node's row count to a level's aggregation, as an extra cell and output column."""
    n_cells = request.n_cells

    def measure_with_counts(rows: RowBatch) -> Entries:
        cells, weights, weighted_targets = request.measure(rows)
        counts = np.bincount(_route_to_open_nodes(weigh, levels, rows).node)
        shifted = cells + cells // n_cells
        count_cells = np.arange(len(counts)) * (n_cells + 1) + n_cells
        return (
            np.append(shifted, count_cells),
            np.append(weights, counts),
            np.append(weighted_targets, counts),
        )

    def decide_with_counts(
        nodes: slice, weights: np.ndarray, weighted_targets: np.ndarray
    ) -> np.ndarray:
        return np.hstack(
            [
                request.decide(nodes, weights[:, :-1], weighted_targets[:, :-1]),
                weights[:, -1:],
            ]
        )

    return AggregationRequest(
        request.n_groups, n_cells + 1, measure_with_counts, decide_with_counts
    )


def _grow_subtrees(
    base_trees: Trees,
    gains: np.ndarray,
    pending_nodes: Sequence[_PendingNode],
    weigh: Weigh,
    depth: int,
    *grow_args: object,
) -> Training[tuple[Trees, np.ndarray]]:
    """Grow a subtree at each pending node using ``grow_args``; return merged trees and gains."""
    width, (nodes, tree_ids, _, sizes, levels) = gains.shape[1], map(
        list, zip(*pending_nodes, strict=True)
    )

    def partition_rows(rows: RowBatch) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        (weights, targets), leaves = weigh(rows), base_trees.leaves(rows.features)
        for group_id, pending in enumerate(pending_nodes):
            indices = np.flatnonzero(
                (leaves[:, pending.tree] == pending.node) & (weights[pending.tree] != 0)
            )
            if len(indices):
                yield group_id, (
                    rows.features[indices],
                    targets[indices],
                    weights[pending.tree, indices],
                )

    def train_subtree(group_id: int) -> Training[tuple[Trees, np.ndarray]]:
        seeds = np.array([pending_nodes[group_id].ticket], np.uint64)
        remaining_depth = depth - pending_nodes[group_id].level
        return grow(
            lambda rows: (rows.weight[None], rows.label),
            width,
            remaining_depth,
            seeds,
            *grow_args,
        )

    subtrees, subtree_gains = zip(
        *(yield GroupTrainingRequest(sizes, partition_rows, train_subtree)), strict=True
    )
    np.add.at(gains, tree_ids, np.vstack(subtree_gains))
    trees = Trees.joined([base_trees, *subtrees])
    for arr in (trees.feature, trees.cut, trees.child):
        arr[nodes] = arr[trees.roots[len(base_trees.roots) :]]
    depths = (
        level + subtree.depth for level, subtree in zip(levels, subtrees, strict=True)
    )
    return (
        trees._replace(roots=base_trees.roots, depth=max(base_trees.depth, *depths)),
        gains,
    )


def grow(
    weigh: Weigh,
    width: int,
    depth: int,
    tickets: np.ndarray | None = None,
    max_features: int | None = None,
    impurity: str = "variance",
    random_cuts: bool = False,
    max_subtree_rows: int = 0,
) -> Training[tuple[Trees, np.ndarray]]:
    """Grow one tree per seed in ``tickets`` (default: one tree), with per-tree feature gains.

    Each node splits on the best of ``max_features`` randomly sampled features (default: all). With
    ``random_cuts``, only one random threshold is evaluated per feature. A node's value is the
    weighted mean of its targets, or NaN if its total weight is zero, which only happens at a root.

    When a fit is too large for one task, nodes with at most ``max_subtree_rows`` rows are deferred,
    and each of their subtrees is grown within a single task.
    """
    if depth < 1:
        raise ValueError("a tree needs a depth of at least 1")
    tickets = np.zeros(1, np.uint64) if tickets is None else tickets
    gains = np.zeros((len(tickets), width))
    tree_ids = np.arange(len(tickets))
    open_nodes = tree_ids
    n_nodes = len(tickets)
    levels = []
    values = []
    level_splits = []
    pending_nodes = []
    while len(levels) < depth and len(open_nodes):
        is_subsampled = max_features is not None and max_features < width
        choices = (
            _sample_features(tickets, width, max_features) if is_subsampled else None
        )
        level_args = weigh, tuple(levels), choices, len(open_nodes)
        find_splits = partial(
            _find_best_splits, impurity, tickets if random_cuts else None
        )
        request = AggregationRequest(
            len(open_nodes),
            (max_features if is_subsampled else width) * N_BINS,
            partial(_build_histograms, *level_args),
            partial(_splits_from_histograms, find_splits),
            shortcut=partial(_find_splits_locally, *level_args, find_splits),
        )
        if max_subtree_rows and len(levels) < depth - 1:
            *columns, n_rows = (yield _with_row_counts(request, weigh, tuple(levels))).T
            best = Splits(*columns)
            is_deferred = (best.gain > 0) & (n_rows <= max_subtree_rows)
            fields = open_nodes, tree_ids, tickets, n_rows.astype(np.int64)
            pending_nodes += map(
                partial(_PendingNode, level=len(levels)),
                *(f[is_deferred].tolist() for f in fields),
            )
            best.gain[is_deferred] = 0
        else:
            best = Splits(*(yield request).T)
        feature = best.choice.astype(np.int64)
        cut = best.cut.astype(np.uint8)
        if is_subsampled:
            feature = choices[np.arange(len(feature)), feature]
        split = np.flatnonzero(best.gain > 0)
        np.add.at(gains, (tree_ids[split], feature[split]), best.gain[split])

        means = np.column_stack([best.left_mean, best.right_mean])[split].ravel()
        children = n_nodes + np.arange(len(means))
        values += [means] if levels else [best.mean, means]
        level_splits.append(
            (open_nodes[split], feature[split], cut[split], children[::2])
        )
        is_impure = (means > 0) & (means < 1) | (impurity == "variance")
        child_slots = (2 * split[:, None] + [0, 1]).ravel()[is_impure]
        next_nodes = np.full(2 * len(open_nodes), -1)
        next_nodes[child_slots] = np.arange(len(child_slots))
        levels.append(_LevelRouting(feature, cut, next_nodes))
        open_nodes = children[is_impure]
        n_nodes = n_nodes + len(means)
        tree_ids = tree_ids[child_slots // 2]
        tickets = splitmix64_mix(
            tickets[child_slots // 2] + (1 + child_slots % 2).astype(np.uint64)
        )

    feature = np.zeros(n_nodes, np.int32)
    cut = np.full(n_nodes, LEAF_CUT, np.uint8)
    child = np.arange(n_nodes, dtype=np.int32)
    for nodes, *split_fields in level_splits:
        feature[nodes], cut[nodes], child[nodes] = split_fields
    roots = np.arange(len(gains), dtype=np.int32)
    base_trees = Trees(roots, feature, cut, child, np.concatenate(values), len(levels))
    if not pending_nodes:
        return base_trees, gains
    return (
        yield from _grow_subtrees(
            base_trees,
            gains,
            pending_nodes,
            weigh,
            depth,
            max_features,
            impurity,
            random_cuts,
        )
    )
