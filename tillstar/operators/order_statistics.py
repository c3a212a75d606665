"""Exact per-group quartiles and stratified samples, without sorting a whole group in one task."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    least,
    lit,
    row_number,
    sha2,
    substring,
    when,
)

from tillstar.operators.joins import left_join, lookup_join, with_group_totals
from tillstar.operators.ranking import with_running_totals
from tillstar.operators.staging import stage

_PREFIX_DIGITS = 4


def quartiles(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return ``q1`` and ``q3`` per group: of n sorted values, those at ceil(n/4) and ceil(3n/4).

    Value counts are aggregated before the shuffle; positions come from their cumulative sum.
    """
    counts_df = df.dropna(subset=value_col).groupBy(group_col, value_col).count()
    cumulative_df = with_running_totals(
        counts_df, [group_col, value_col], through=col("count")
    )
    positions_df = with_group_totals(
        cumulative_df,
        group_col,
        value_col,
        size=F.sum("count"),
        start=F.min(col("through") - col("count")),
    )

    def quartile_expr(quartile: int) -> Column:
        is_at_or_above = (col("through") - col("start")) * 4 >= col("size") * quartile
        return F.min(when(is_at_or_above, col(value_col))).alias(f"q{quartile}")

    return positions_df.groupBy(group_col).agg(quartile_expr(1), quartile_expr(3))


def stratified_sample(
    df: DataFrame, group_col: str, key_col: str, one_in: int
) -> DataFrame:
    """Sample ceil(n / one_in) of each group's n rows, taking the lowest SHA-256 hashes of the
    unique key. The added ``weight`` column scales the sample back up to n.

    A histogram of hash prefixes gives each group a cutoff: the last prefix needed to fill its
    quota. Only rows up to the cutoff are shuffled and sorted. Prefixes far beyond the sampling
    rate share an overflow bucket, which only small groups need because hashes are uniform.
    """
    num_prefixes = 16**_PREFIX_DIGITS
    overflow_bucket = format(
        min(math.ceil(4 * num_prefixes / one_in), num_prefixes - 1),
        f"0{_PREFIX_DIGITS}x",
    )
    hashed_df = df.withColumn(
        "_hash", sha2(col(key_col).cast("string"), 256)
    ).withColumn(
        "_bucket", least(substring("_hash", 1, _PREFIX_DIGITS), lit(overflow_bucket))
    )
    bucket_cols = (group_col, "_bucket")
    group_window = Window.partitionBy(group_col)
    group_size = F.sum("count").over(group_window)
    histogram_df = hashed_df.groupBy(*bucket_cols).count()
    bucket_stats_df = histogram_df.select(
        *bucket_cols,
        group_size.alias("_size"),
        ceil(group_size / one_in).alias("_quota"),
        (F.sum("count").over(group_window.orderBy("_bucket")) - col("count")).alias(
            "_before"
        ),
    )
    selected_buckets_df = stage(bucket_stats_df.filter(col("_before") < col("_quota")))
    cutoffs_df = selected_buckets_df.groupBy(group_col).agg(
        F.max("_bucket").alias("_cut_off")
    )
    with_cutoff_df = lookup_join(
        hashed_df, {group_col: cutoffs_df}, spread_by=key_col, match_nulls=True
    )
    candidates_df = stage(with_cutoff_df.filter(col("_bucket") <= col("_cut_off")))
    rank_in_group = col("_before") + row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("_hash")
    )
    return (
        left_join(candidates_df, selected_buckets_df, bucket_cols, match_nulls=True)
        .withColumn("_place", rank_in_group)
        .filter(col("_place") <= col("_quota"))
        .select(*df.columns, (col("_size") / col("_quota")).alias("weight"))
    )
