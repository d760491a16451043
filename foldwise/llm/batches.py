"""Helpers for applying NumPy and Arrow functions to a DataFrame in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.frames import SHUFFLE_CLEANUP_KEY, null_to_empty
from foldwise.runtime import ship_package, spread

BATCH_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Operators do not modify the configuration of a session created with these settings.
SESSION_SETTINGS = {_BATCH_SETTING: str(BATCH_BYTES), SHUFFLE_CLEANUP_KEY: "true"}

type Batches = Iterator[pa.RecordBatch]
type Columns = Mapping[str, pa.Array | np.ndarray | Sequence]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), with enough partitions to use all cores."""
    return spread(
        docs.select(docs["doc_id"].cast("long"), null_to_empty("text")), "doc_id"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Text processing uses many times the input size in memory. A row that exceeds the limit is sent
    as its own batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of size-limited Arrow batches."""
    ship_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch, passing through any ``schema`` columns it does not return."""
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            computed = func(batch)
            columns = {
                name: computed[name] if name in computed else batch[name]
                for name in output_schema.names
            }
            yield pa.RecordBatch.from_pydict(columns, output_schema)
        # Python workers are reused across tasks, so release this task's unused memory.
        pa.default_memory_pool().release_unused()

    return map_partitions(df, process_partition, schema)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
