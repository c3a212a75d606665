"""SparkSession setup for the command line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The master, memory and number of shuffle partitions are left to spark-submit.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, and codegen for all 50 sale fields exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let Spark delete the checkpoints of staged results that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams accept arbitrarily late records, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for each expression slows down query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults, overridden by ``settings``.

    The library gives the same results in any session; these settings only affect performance.
    """
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
