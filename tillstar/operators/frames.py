"""DataFrame partitioning and union helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.sizing import estimate_size_bytes

# Bounds on compressed input per core: below the minimum a task isn't worth its overhead, and above
# the threshold Spark's file scan already splits the input.
_MIN_BYTES_PER_TASK = 256 * 2**10
_SCAN_SPLIT_THRESHOLD_BYTES = 8 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files by their first column before expensive per-row work.

    Spark would otherwise process each file in a single task. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes > num_cores * _SCAN_SPLIT_THRESHOLD_BYTES
        or num_partitions < 2 * max(len(df.inputFiles()), 1)
    ):
        return df
    return df.repartition(num_partitions, df.columns[0])


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to the number of cores or shuffle partitions, whichever is greater.

    Use before a global sketch aggregation to avoid one partial sketch per file split, so the load
    on the single task that merges them does not grow with the data.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )
