"""Table-level helpers shared by the corpus operators, using only the DataFrame API."""

import json
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName
from foldwise.runtime import resolve_output_folder

MAX_BROADCAST_ROWS = 500_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# monotonically_increasing_id stores the row number in these low bits, below the partition id.
_ROW_BITS = 33

type Hint = Callable[[DataFrame], DataFrame]

_shuffle_cleanup_lock = threading.Lock()
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()


def null_to_empty(name: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(name, F.lit("")).alias(name)


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return F.unhex(F.sha2(text, 256))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a single array literal from a list of any length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable ``SHUFFLE_CLEANUP_KEY`` until the last concurrent context exits."""
    with _shuffle_cleanup_lock:
        if (
            _shuffle_cleanup_refcounts[spark]
            or spark.conf.get(SHUFFLE_CLEANUP_KEY) != "true"
        ):
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if _shuffle_cleanup_refcounts[spark] > 1:
                _shuffle_cleanup_refcounts[spark] -= 1
            elif _shuffle_cleanup_refcounts.pop(spark, 0):
                spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")


def stage(rows: DataFrame) -> DataFrame:
    """Materialise rows as a new Parquet table in the shared folder so they survive executor loss.

    Upstream shuffle files are no longer needed after the write, so Spark may clean them up.
    """
    spark = rows.sparkSession
    path = resolve_output_folder(rows.sparkSession, None)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def choose_join_hint(max_rows: int) -> Hint:
    """Return a broadcast hint if ``max_rows`` fixed-width rows fit the limit, else a no-op."""
    return F.broadcast if max_rows <= MAX_BROADCAST_ROWS else lambda table: table


def join_on_keys(
    rows: DataFrame, table: DataFrame, keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Join wide rows to a staged table of fixed-width columns, avoiding a shuffle if possible.

    ``keys`` maps each join key of the table to an expression over ``rows``; matching is null-safe.
    The table is broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows. Otherwise both sides are
    shuffled, and adaptive query execution handles skewed keys.
    """
    prefix = "_" * (1 + max(map(len, rows.columns)))
    right = table.withColumnsRenamed({name: prefix + name for name in keys})
    right = choose_join_hint(table.count())(right)
    condition = reduce(
        and_, (expr.eqNullSafe(F.col(prefix + name)) for name, expr in keys.items())
    )
    return rows.join(right, condition, how).drop(*(prefix + name for name in keys))


def sort_with_rank(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and stage the rows, adding a consecutive zero-based ``rank``.

    A single range shuffle produces balanced partitions, so a skewed leading key spans many tasks.
    Only the partition sizes are collected to the driver.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    staged = stage(ordered.withColumn("rank", F.monotonically_increasing_id()))
    partition_id = F.shiftright("rank", _ROW_BITS).cast("int")
    sizes = dict(staged.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0))),
    ]
    row_index = F.col("rank").bitwiseAND((1 << _ROW_BITS) - 1)
    return staged.withColumn(
        "rank", F.get(array_literal(offsets, "long"), partition_id) + row_index
    )


def sample_training_documents(
    docs: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct, untruncated documents by id hash, within the document and byte limits."""
    text = null_to_empty("text")
    keys = {"draw": F.xxhash64("doc_id", F.lit(seed)), "size": F.octet_length(text)}
    fraction = min(1.0, 4 * max_documents / max(docs.count(), 1))
    hashed = docs.select(*(expr.alias(name) for name, expr in keys.items()))
    candidates = hashed.filter(F.col("draw") <= (2 * fraction - 1) * 2.0**63).distinct()
    selected = []
    for row in candidates.orderBy(*keys).take(max_documents):
        if row.size <= max_bytes:
            max_bytes -= row.size
            selected.append(row.asDict())
    sample_keys = docs.sparkSession.range(1).select(
        F.inline(array_literal(selected, "struct<draw: long, size: int>"))
    )
    return join_on_keys(docs, sample_keys, keys, "left_semi").distinct()


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents kept by deduplication, once each and with all their columns.

    ``dedup_results`` must have ``doc_id``, ``text_sha256`` and ``kept`` for every row of ``docs``.
    """
    keys = {"doc_id": F.col("doc_id"), "digest": digest(null_to_empty("text"))}
    counts = dedup_results.groupBy(
        "doc_id", F.unhex("text_sha256").alias("digest"), "kept"
    ).count()
    duplicate_keys = stage(counts.filter("NOT kept OR count > 1"))
    unique_docs = join_on_keys(docs, duplicate_keys, keys, "left_anti")
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    repeated_docs = join_on_keys(docs, duplicate_keys.filter("kept"), keys, "left_semi")
    deduplicated = repeated_docs.groupBy(*keys.values()).agg(
        F.first(F.struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
