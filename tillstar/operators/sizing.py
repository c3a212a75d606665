"""Whether a table is *small*: within ``spark.sql.autoBroadcastJoinThreshold``.

Only a small table is ever broadcast, or worked on by a single task. Spark's own estimate follows
the size of compressed files, which says nothing about text: a megabyte of Parquet can hold
gigabytes of one repeated description. Nor does the estimate grow when rows are exploded. So it is
trusted only for numbers that come straight from stored files; all else is measured.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.operators.staging import stage_and_observe

_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "struct", "map")
_FILE_SCAN_NODES = ("Project", "Filter", "LogicalRelation", "LocalRelation")


class SizedTable(NamedTuple):
    """A DataFrame and whether it is known to fit the broadcast threshold."""

    rows: DataFrame
    is_small: bool

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small, or a sort-merge hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is file-based and far too high for joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _variable_width_columns(table: DataFrame) -> list[str]:
    return [
        name for name, dtype in table.dtypes if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]


def _bytes_in_memory(table: DataFrame) -> Column:
    widths = [
        f"ifnull(octet_length(string({name})), 0)"
        for name in _variable_width_columns(table)
    ]
    row_bytes = " + ".join([f"8L * {len(table.columns) + 1}", *widths])
    return expr(f"ifnull(sum({row_bytes}), 0)")


def _is_estimated_broadcastable(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def _is_measured_broadcastable(table: DataFrame) -> bool:
    threshold = get_broadcast_threshold(table.sparkSession)
    return threshold >= 0 and table.agg(_bytes_in_memory(table)).first()[0] <= threshold


def _plan_contains_only(table: DataFrame, *node_names: str) -> bool:
    node = table._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in node_names:
        if node.children().isEmpty():
            return True
        node = node.children().head()
    return False


def _has_reliable_size_estimate(table: DataFrame) -> bool:
    return not _variable_width_columns(table) and _plan_contains_only(
        table, *_FILE_SCAN_NODES, "Aggregate"
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a stored table is small. Runs a job only if the estimate fits but is unreliable."""
    return _is_estimated_broadcastable(table) and (
        _has_reliable_size_estimate(table) or _is_measured_broadcastable(table)
    )


def stage_and_size(table: DataFrame) -> SizedTable:
    """Stage the table and measure it against the broadcast threshold in the same pass."""
    staged_df, metrics = stage_and_observe(table, size=_bytes_in_memory(table))
    return SizedTable(
        staged_df, metrics["size"] <= get_broadcast_threshold(table.sparkSession)
    )


def size_up(table: DataFrame) -> SizedTable:
    """Determine whether the table is small using the cheapest available check. It is staged only
    if measuring it would otherwise compute it twice."""
    if _has_reliable_size_estimate(table) and _is_estimated_broadcastable(table):
        return SizedTable(table, is_small=True)
    if _plan_contains_only(table, *_FILE_SCAN_NODES, "LogicalRDD"):
        return SizedTable(table, _is_measured_broadcastable(table))
    return stage_and_size(table)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Stage the table and add a broadcast hint if its measured size fits the threshold.

    AQE would choose the same join strategy, but only after shuffling the other side.
    """
    return stage_and_size(table).for_join()
