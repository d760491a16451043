"""SparkSession factory and default configuration for this package's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # AQE splits skewed join partitions at runtime; see ``operators.joins.lookup``.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs checkpoint often, so let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted and would outgrow the heap, so store it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit provides it.

    These settings do not affect results, so the jobs also run in an externally created session.
    """
    builder = SparkSession.builder.appName("foldwise").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
