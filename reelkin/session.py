"""SparkSession setup with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints; long-running streaming queries depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state never expires, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cache and reuse generated classes, since each new class needs its own JIT warm-up.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows iterative jobs noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compared with TCP, Unix domain sockets halve the fixed cost of stages using Python workers.
    "spark.python.unix.domain.socket.enabled": "true",
    # Socket files store no data, and container directories often exceed the socket path limit.
    "spark.python.unix.domain.socket.dir": "/tmp",
}


def get_session(
    app_name: str = "reelkin", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; the master comes from ``spark-submit``."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
