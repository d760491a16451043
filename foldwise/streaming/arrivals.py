"""Run streaming queries over incoming files."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwise.runtime import is_local
from foldwise.sources.journal import Journal, compute_fingerprint
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.tables import Inputs, get_optional_path, read_table

REPLAY_BATCH_COUNT = 3
FILES_PER_BATCH = 1000


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, cap the state partitions of new streams at the number of cores.

    Spark never coalesces state partitions, and each writes its own files in every micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = int(spark.conf.get(conf_key))
    n_cores = spark.sparkContext.defaultParallelism
    spark.conf.set(
        conf_key,
        min(original_partitions, n_cores) if is_local(spark) else original_partitions,
    )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_partitions)


class StreamingInputs:
    """Streaming sources for a job that stores its checkpoints in ``folder``.

    Each stream reads the folder given by the ``arriving_<table>`` input. If that is not set, the
    stored table is replayed, which supports backfilling or testing a new stream. Replayed rows are
    hash-partitioned into a few batches, so they arrive out of order, and the streams restart for
    each batch. An output is tied to the data first replayed into it and rejects different data.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs, folder: str):
        self._spark = spark
        self._inputs = inputs
        self._folder = folder
        self._replayed: dict[str, DataFrame] = {}

    def stream(self, table: str) -> DataFrame:
        """Read the table as a streaming DataFrame with its declared schema."""
        path = get_optional_path(self._inputs, f"arriving_{table}")
        if path is None:
            self._replayed[table] = read_table(self._spark, self._inputs, table)
            path = f"{self._folder}/replay/{table}/step=*"
        reader = self._spark.readStream.schema(SCHEMAS[table])
        reader = reader.options(
            maxFilesPerTrigger=FILES_PER_BATCH, recursiveFileLookup=True
        )
        return reader.parquet(path)

    def _deliveries(self, table: str, df: DataFrame) -> Journal:
        source_journal = Journal(self._spark, f"{self._folder}/replayed/{table}")
        fingerprint = compute_fingerprint(df)
        source_journal.commit(0, content=fingerprint)
        if source_journal.note(0)["content"] != fingerprint:
            raise ValueError(
                f"{table} has changed since it was replayed; choose another output"
            )
        return Journal(self._spark, f"{self._folder}/replay/{table}")

    def catch_up(self, writers: Mapping[str, DataStreamWriter]) -> None:
        """Run the named streams from their checkpoints until all available data is processed."""
        replays = [
            (self._deliveries(table, df), df) for table, df in self._replayed.items()
        ]
        # An interrupted replay batch must be rewritten before any stream sees its partial files.
        pending_batches = [
            n
            for n in range(REPLAY_BATCH_COUNT)
            if any(n not in journal for journal, _ in replays)
        ]
        for batch_id in pending_batches:
            batch_filter = f"pmod(xxhash64(*), {REPLAY_BATCH_COUNT}) = {batch_id}"
            for journal, df in replays:
                journal.commit(batch_id, df.filter(batch_filter))
            self._run(writers)
        if not pending_batches:
            self._run(writers)

    def _run(self, writers: Mapping[str, DataStreamWriter]) -> None:
        queries = []
        try:
            for name, writer in writers.items():
                writer.option(
                    "checkpointLocation", f"{self._folder}/checkpoints/{name}"
                )
                with _limit_state_partitions(self._spark):
                    queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
