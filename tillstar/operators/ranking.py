"""Distributed ranks and running totals over a global sort order.

A window without ``partitionBy`` sends every row through one task. These operators range-partition
the rows instead, process each range independently, then offset it by the total of the preceding
ranges. ``order_by`` must have no ties: ending it with a unique key makes results deterministic
and lets a partition boundary fall inside a run of equal values.

Row numbers and running totals are staged, so they can be reused without recomputation.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, starmap

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tillstar.operators.frames import get_shuffle_partitions
from tillstar.operators.staging import stage_and_observe

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the position within a partition in this many low bits.
_POSITION_BITS = 33
# Hash ranges are assigned to tasks pseudo-randomly, so use several per task to balance the load.
_HASH_RANGES_PER_TASK = 8


def _partition_by_range(df: DataFrame, order_by: SortOrder) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())


def _add_range_offsets(
    df: DataFrame, range_totals: Iterable[Row], sum_cols: Iterable[str], after: int = 0
) -> DataFrame:
    """Convert cumulative sums within each ``_range`` to global ones. ``range_totals`` holds each
    range's final sums; its size scales with the shuffle partition count, not the data volume.
    """
    totals_by_range = {row["_range"]: row for row in range_totals}
    range_ids = range(max(totals_by_range, default=0))

    def add_offset(name: str) -> Column:
        totals = (
            totals_by_range[range_id][name] if range_id in totals_by_range else 0
            for range_id in range_ids
        )
        # Use one string, which Spark constant-folds, instead of thousands of literals.
        offsets = ",".join(map(str, accumulate(totals, initial=after)))
        return expr(f"{name} + CAST(split('{offsets}', ',') AS array<bigint>)[_range]")

    return df.withColumns({name: add_offset(name) for name in sum_cols}).drop("_range")


def _cumulative_sum_across_ranges(
    df: DataFrame, order_by: SortOrder, steps: Mapping[str, Column], after: int = 0
) -> DataFrame:
    """Add running totals to rows with a ``_range``, collecting range totals in the staging pass."""
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        name: F.sum(increment).over(cumulative_window)
        for name, increment in steps.items()
    }
    staged_df, metrics = stage_and_observe(
        df.withColumns({**sums, "_is_end": isnull(lead("_range").over(range_window))}),
        ends=collect_list(when(col("_is_end"), array("_range", *steps))),
    )
    range_totals = starmap(Row("_range", *steps), metrics["ends"])
    return _add_range_offsets(staged_df.drop("_is_end"), range_totals, steps, after)


def with_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, starting at ``after + 1``."""
    local_row_number = expr(
        f"(monotonically_increasing_id() & {2**_POSITION_BITS - 1}) + 1"
    )
    sorted_df = _partition_by_range(df, order_by).sortWithinPartitions(*order_by)
    staged_df, metrics = stage_and_observe(
        sorted_df.withColumn(output_col, local_row_number), last=F.max("_range")
    )
    totals = (
        staged_df.groupBy("_range").agg(F.max(output_col).alias(output_col)).collect()
        if metrics["last"]
        else []
    )
    return _add_range_offsets(staged_df, totals, [output_col], after)


def deduplicate_and_number_hashes(
    df: DataFrame,
    hash_col: str,
    output_col: str,
    after: int = 0,
    dedup_order: SortOrder = (),
) -> DataFrame:
    """Keep the first row per hash by ``dedup_order``, numbered in hash order from ``after + 1``.

    Hashes are uniform, so their leading hex digits give balanced ranges without sampling, and a
    single shuffle serves both deduplication and sorting.
    """
    num_ranges = get_shuffle_partitions(df.sparkSession) * _HASH_RANGES_PER_TASK
    range_id = expr(
        f"int(shiftright(bigint(conv(left({hash_col}, 8), 16, 10)) * {num_ranges}, 32))"
    )
    order_by = [hash_col, *dedup_order]
    previous_hash = lag(hash_col).over(Window.partitionBy("_range").orderBy(*order_by))
    deduplicated_df = (
        df.withColumn("_range", range_id)
        .withColumn("_is_first", ~previous_hash.eqNullSafe(col(hash_col)))
        .filter("_is_first")
        .drop("_is_first")
    )
    return _cumulative_sum_across_ranges(
        deduplicated_df, order_by, {output_col: lit(1)}, after
    )


def with_running_totals(
    df: DataFrame, order_by: SortOrder, **steps: Column
) -> DataFrame:
    """Add an inclusive running total for each named non-null integer expression in ``steps``."""
    return _cumulative_sum_across_ranges(
        _partition_by_range(df, order_by), order_by, steps
    )


def top_rows(
    df: DataFrame, order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top rows."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).withColumn(rank_col, rank)


def top_rows_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark also applies the ``row_number`` filter before the shuffle (``WindowGroupLimit``),
    so a skewed group receives at most ``limit`` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_df = df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)
    return top_df.withColumn(rank_col, col(rank_col).cast("long"))
