"""Streaming sinks with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldwise.operators.joins import deduplicate_by_key, lookup
from foldwise.sources.journal import Journal


def append_to_parquet(df: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet table. Spark's file sink log prevents duplicate batches."""
    return df.writeStream.format("parquet").option("path", path)


def foreach_update_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch's new and updated rows and its batch ID."""
    return df.writeStream.outputMode("update").foreachBatch(handler)


def _get_covering_steps(n_batches: int) -> list[int]:
    """Return the steps that cover the first ``n_batches`` batches, one per set bit of the count."""
    return [(n_batches >> bit << bit) - 1 for bit in range(64) if n_batches >> bit & 1]


class UpsertTable:
    """A merge-on-read Parquet table that upserts rows by key, in batches numbered from 0.

    Each batch writes its changed rows, and readers take the latest row per key. Steps are compacted
    like carries in a binary counter: every second step merges the previous one, every fourth the
    previous three, and so on. After n batches, a read opens O(log n) steps and each row has been
    written O(log n) times. Each step is hash-partitioned into ``n_buckets`` by the first key column.
    For IDs that increase over time, ``key_span`` places that many consecutive IDs in one bucket, so
    a batch of recent IDs reads few buckets. Neither setting may change for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        n_buckets: int = 1,
        key_span: int | None = None,
    ):
        self._batches = Journal(spark, folder, f"{schema}, bucket INT", ["bucket"])
        self._keys = keys
        self._n_buckets = n_buckets
        bucket_key = F.expr(f"`{keys[0]}` div {key_span:d}") if key_span else keys[0]
        self._bucket = (
            F.pmod(F.xxhash64(bucket_key), n_buckets).cast("int").alias("bucket")
        )

    def __contains__(self, batch_id: int) -> bool:
        return batch_id in self._batches

    def _newest(self, versions: DataFrame) -> DataFrame:
        return deduplicate_by_key(versions, self._keys, "-step")

    def read(
        self, before_batch: int | None = None, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest committed snapshot, or the snapshot just before ``before_batch``.

        If ``touched_by`` is given, return only the rows that match it on the first key column, and
        prune the scan to the buckets containing those keys.
        """
        if before_batch is None:
            before_batch = max(self._batches.steps(), default=-1) + 1
        steps = _get_covering_steps(before_batch)
        versions = self._batches.read(steps)
        if touched_by is not None:
            affected_keys = touched_by.select(self._keys[0]).distinct()
            if self._n_buckets > 1:
                buckets = [
                    row.bucket
                    for row in affected_keys.select(self._bucket).distinct().collect()
                ]
                versions = versions.filter(F.col("bucket").isin(buckets))
            versions = lookup(
                versions, affected_keys, affected_keys.columns, "left_semi"
            )
        return (self._newest(versions) if len(steps) > 1 else versions).drop(
            "step", "bucket"
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Retries after a restart are idempotent."""
        if batch_id in self._batches:
            # Spark only commits a batch's state once all of its rows have been consumed.
            df.write.format("noop").mode("append").save()
            return
        df = df.select("*", self._bucket)
        if steps_to_compact := set(_get_covering_steps(batch_id)) - set(
            _get_covering_steps(batch_id + 1)
        ):
            changes = df.withColumn("step", F.lit(batch_id))
            versions = changes.unionByName(self._batches.read(sorted(steps_to_compact)))
            df = self._newest(versions).drop("step")
        if self._n_buckets > 1:
            df = df.hint("rebalance", "bucket")
        self._batches.commit(batch_id, df)
