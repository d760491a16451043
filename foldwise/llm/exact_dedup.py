"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition sorts its digests into runs. Partitions then exchange runs in binomial rounds:
each round pools the runs of ``fan_in`` times as many partitions and splits the digest space into
``fan_in`` times as many ranges. A node therefore merges about one partition's worth of entries at
every level, including the root, and a text takes one entry per run regardless of its frequency.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import Batches, Columns, map_batches, map_partitions
from foldwise.llm.frames import (
    digest,
    join_on_keys,
    filter_kept_documents,
    null_to_empty,
    stage,
)

# "witness" is an independent secondary hash of the text and its length. The minimum rank is kept.
ENTRY_DTYPE = np.dtype(
    [("digest", "S32"), ("witness", "i8"), ("rank", "i8"), ("size", "i8")]
)
_RUNS_SCHEMA = "pool long, part long, run binary"


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same digest, which invalidates the result."""


def merge_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge runs into one entry per digest, with its minimum rank and total size.

    NumPy's stable sort detects presorted runs in its input and only needs to merge them.
    """
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    is_duplicate = entries["digest"][1:] == entries["digest"][:-1]
    if (is_duplicate & (entries["witness"][1:] != entries["witness"][:-1])).any():
        raise DigestCollisionError(
            "texts with the same digest differ in their second hash"
        )
    group_starts = np.flatnonzero(np.concatenate([[True], ~is_duplicate]))
    merged = entries[group_starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    merged["size"] = np.add.reduceat(entries["size"], group_starts)
    return merged


def _partition_run(run: np.ndarray, pool: int, n_parts: int) -> pa.RecordBatch:
    """Partition a run by digest range, with one part per node of its next pool."""
    prefixes = np.frombuffer(run["digest"].astype("S4").tobytes(), ">u4").astype(
        np.int64
    )
    boundaries = np.searchsorted(prefixes * n_parts >> 32, np.arange(n_parts + 1))
    return pa.RecordBatch.from_pylist(
        [
            {"pool": pool, "part": part, "run": run[start:end].tobytes()}
            for part, (start, end) in enumerate(pairwise(boundaries))
            if start < end
        ]
    )


def _build_leaf_runs(
    batches: Batches, partitions: int, leaves: int, fan_in: int
) -> Batches:
    for batch_index, batch in enumerate(batches):
        leaf = (TaskContext.get().partitionId() + batch_index * partitions) % leaves
        run = np.ones(batch.num_rows, ENTRY_DTYPE)
        for field in ("digest", "witness", "rank"):
            run[field] = batch[field].to_numpy(zero_copy_only=False)
        yield _partition_run(merge_runs([run]), leaf // fan_in, min(fan_in, leaves))


def _merge_round(runs: DataFrame, fan_in: int, n_next_parts: int) -> DataFrame:
    def merge_node(node: pa.Table) -> pa.Table:
        merged = merge_runs(
            [np.frombuffer(run.as_buffer(), ENTRY_DTYPE) for run in node["run"]]
        )
        return pa.table(
            _partition_run(merged, node["pool"][0].as_py() // fan_in, n_next_parts)
        )

    return runs.groupBy("pool", "part").applyInArrow(merge_node, _RUNS_SCHEMA)


def _iter_pool_sizes(leaves: int, fan_in: int) -> Iterator[int]:
    size = fan_in
    while size < leaves * fan_in or size == fan_in:
        yield size
        size *= fan_in


def _extract_duplicate_entries(batch: pa.RecordBatch) -> Columns:
    entries = np.frombuffer(b"".join(batch["run"].to_pylist()), ENTRY_DTYPE)
    entries = entries[entries["size"] > 1]
    digests = entries["digest"].copy().view("V32").tolist()
    return {"digest": digests, "least": entries["rank"], "size": entries["size"]}


def _find_duplicate_groups(
    entries: DataFrame, fan_in: int, node_entries: int
) -> DataFrame:
    """Return the ``digest``, minimum rank (``least``) and ``size`` of each duplicate group."""
    partitions = max(entries.rdd.getNumPartitions(), 1)
    leaves = max(partitions, -(-entries.count() // node_entries))
    build_runs = partial(
        _build_leaf_runs, partitions=partitions, leaves=leaves, fan_in=fan_in
    )
    runs = map_partitions(entries, build_runs, _RUNS_SCHEMA)
    for pool_size in _iter_pool_sizes(leaves, fan_in):
        runs = _merge_round(runs, fan_in, min(pool_size * fan_in, leaves))
    return stage(
        map_batches(
            runs, _extract_duplicate_entries, "digest binary, least long, size long"
        )
    )


def _check_digest_collisions(texts: DataFrame, groups: DataFrame) -> None:
    duplicates = join_on_keys(
        texts.select("text"), groups, {"digest": digest("text")}, "left_semi"
    )
    if duplicates.distinct().count() != groups.count():
        raise DigestCollisionError("texts with the same digest differ in their bytes")


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    compare_texts: bool = True,
    fan_in: int = 8,
    node_entries: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep`` selects whether the "smallest" or "largest" id of each duplicate group is retained.
    Every merge verifies equal digests with a secondary hash, and ``compare_texts`` adds a scan to
    compare duplicates byte for byte. A merge holds up to about ``node_entries`` 56-byte entries.

    Null text is treated as empty. Repeated rows are each counted and get the same result. A row
    with a null id cannot be referenced, so it forms its own group and is kept. Empty input
    produces an empty result.
    Other columns are ignored. Very long texts are hashed in full and shuffled only if duplicated.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # Bitwise NOT reverses the id order, and applying it again restores the original ids.
    rank_fn = F.col if keep == "smallest" else F.bitwise_not
    texts = docs.select(docs["doc_id"].cast("long"), null_to_empty("text"))
    secondary_hash = F.xxhash64("text", F.octet_length("text")).alias("witness")
    digests = stage(
        texts.select("doc_id", digest("text").alias("digest"), secondary_hash)
    )

    has_id = F.col("doc_id").isNotNull()
    entries = digests.filter(has_id).select(
        "digest", "witness", rank_fn("doc_id").alias("rank")
    )
    groups = _find_duplicate_groups(entries, fan_in, node_entries)
    if compare_texts:
        _check_digest_collisions(texts, groups)

    keep_id = F.coalesce(F.when(has_id, rank_fn("least")), "doc_id")
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce(F.when(has_id, F.col("size")), F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, once each and with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, keep))
