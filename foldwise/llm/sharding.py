"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and the shards' virtual nodes are hashed onto one ring. Rows are assigned in ring order to the
first node clockwise whose shard has spare capacity. In that order, the result depends only on the
number of rows before each node, so no row-by-row assignment is needed: the rows are sorted once,
and each row's rank determines its shard and slot.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName
from foldwise.llm.frames import array_literal, sort_with_rank
from foldwise.sources.sinks import materialise_table

MAX_RING_NODES = 1 << 20


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (position, shard) for each virtual node in clockwise order.

    Adding shards does not move existing nodes.
    """

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], signed=True
        )

    return sorted(
        (hash_node(s, n), s) for s in range(n_shards) for n in range(virtual_nodes)
    )


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, the capacities sum to exactly ``n_rows``."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than ``value``, using binary search."""
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )
    bounds_array = array_literal(bounds, "long")
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )


def _allocate_rank_ranges(
    node_shards: Sequence[int], arc_counts: Mapping[int, int], capacities: Sequence[int]
) -> list[dict]:
    """Split the ranks into single-shard ranges, with at most one range per ring arc and shard."""
    loads = [0] * len(capacities)
    rank_ranges = []
    rank = 0
    node = 0
    for arc, remaining in sorted(arc_counts.items()):
        home_shard = node_shards[arc % len(node_shards)]
        # Nodes skipped by earlier rows are still full, so there is no need to revisit them.
        node = max(node, arc)
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if n_assigned := min(remaining, capacities[shard] - loads[shard]):
                rank_ranges.append(
                    {
                        "rank": rank,
                        "shard": shard,
                        "slot": loads[shard],
                        "home": home_shard,
                    }
                )
                loads[shard] += n_assigned
                rank += n_assigned
                remaining -= n_assigned
            else:
                node += 1
    return rank_ranges


def assign_shards(
    df: DataFrame,
    key: ColumnOrName,
    n_shards: int,
    tie_break: ColumnOrName = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, its contiguous ``slot`` in that shard and its key's ``home_shard``.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. Without slack, the
    counts differ by at most one. Rows with the same key are colocated, ordered by ``tie_break``,
    until their shard is full, and then overflow clockwise. A skewed key, such as one with a third
    of all rows, therefore spans several shards and is sorted by many tasks.

    Null is treated as a regular key, and duplicate rows each get their own slot. Input columns with
    any of the three output names are overwritten. Empty input produces an empty result.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"the ring needs 1 to {MAX_RING_NODES} nodes, and slack is not negative"
        )
    positions, node_shards = zip(*build_hash_ring(n_shards, virtual_nodes), strict=True)
    keyed_df = df.select(F.struct("*"), F.xxhash64(key), tie_break).toDF(
        "row", "position", "tie"
    )
    ranked_df = sort_with_rank(keyed_df, ["position", "tie"])

    arc_counts = dict(
        ranked_df.groupBy(_count_below(positions, F.col("position"))).count().collect()
    )
    rank_ranges = _allocate_rank_ranges(
        node_shards,
        arc_counts,
        compute_shard_capacities(sum(arc_counts.values()), n_shards, slack),
    )
    range_index = (
        _count_below(
            [rank_range["rank"] for rank_range in rank_ranges], F.col("rank") + 1
        )
        - 1
    )
    ranges_array = array_literal(
        rank_ranges, "struct<rank: long, shard: int, slot: long, home: int>"
    )
    shard_cols = {
        "shard": F.col("stretch.shard"),
        "slot": F.col("stretch.slot") + F.col("rank") - F.col("stretch.rank"),
        "home_shard": F.col("stretch.home"),
    }
    return ranked_df.withColumn("stretch", F.get(ranges_array, range_index)).select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in shard_cols
        ),
        *(column.alias(name) for name, column in shard_cols.items()),
    )


def write_shards(assigned_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of ``assign_shards`` to ``shards/shard=N`` partitions and read it back."""
    return materialise_table(
        assigned_df.sortWithinPartitions("shard", "slot"), folder, "shards", ["shard"]
    )
