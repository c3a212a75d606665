"""Global rankings of dimension members, with aggregates for the groups they belong to."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, monotonically_increasing_id

from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import SortOrder, with_row_numbers, top_rows
from tillstar.operators.sizing import SizedTable

# Maps grouping columns to their aggregate expressions, keyed by output column name.
GroupTotals = Mapping[tuple[str, ...], Mapping[str, Column]]


def with_ranks_and_totals(
    members: SizedTable,
    ranks: Mapping[str, SortOrder],
    groups: GroupTotals,
    top: int | None = None,
) -> DataFrame:
    """Add the named ranks and group totals to ``members``, whose first column must be its key.

    Null keys form their own group. ``top`` limits the output to the top N rows by the first rank;
    ranks and totals are still computed over all members.
    """
    rank_fn = _rank_single_partition if members.is_small else _rank_distributed
    return rank_fn(members.rows, ranks, groups, top)


def _rank_single_partition(
    members: DataFrame,
    ranks: Mapping[str, SortOrder],
    groups: GroupTotals,
    top: int | None,
) -> DataFrame:
    """Rank a small dimension, such as stores, in one partition to avoid shuffle overhead."""
    df = members.coalesce(1)
    for group_cols, aggregates in groups.items():
        group_window = Window.partitionBy(*group_cols)
        df = df.withColumns(
            {name: expr.over(group_window) for name, expr in aggregates.items()}
        )
    row_number = monotonically_increasing_id() + 1
    for name, order_by in reversed(ranks.items()):
        df = df.sortWithinPartitions(*order_by).withColumn(name, row_number)
    return df if top is None else df.filter(col(next(iter(ranks))) <= top)


def _rank_distributed(
    members: DataFrame,
    ranks: Mapping[str, SortOrder],
    groups: GroupTotals,
    top: int | None,
) -> DataFrame:
    """Rank a dimension of any size across partitions, even if its groups are heavily skewed."""
    primary_rank, *secondary_ranks = ranks
    ranked_df = members
    for name in secondary_ranks:
        ranked_df = with_row_numbers(ranked_df, ranks[name], name)
    if top is None:
        ranked_df = with_row_numbers(ranked_df, ranks[primary_rank], primary_rank)
    else:
        ranked_df = top_rows(ranked_df, ranks[primary_rank], top, primary_rank)
    lookups = {
        group_cols: members.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        for group_cols, aggregates in groups.items()
    }
    return lookup_join(
        ranked_df, lookups, spread_by=members.columns[0], match_nulls=True
    )
