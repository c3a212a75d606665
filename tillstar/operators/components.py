"""Connected components, computed in a number of iterations logarithmic in the graph size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillstar.operators.joins import lookup_join, with_group_totals
from tillstar.operators.staging import stage, stage_and_count, stage_as_table


def _distinct_edges(
    edges: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, int]:
    normalized = edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return stage_and_count(normalized.filter("a != b").distinct())


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return a node's merge priority. Nodes merge into the neighbour with the lowest value.

    Priorities are rehashed every second iteration. Two iterations with the same order contract a
    star graph of any size, and a new random order shortens a path by a constant fraction, even if
    its IDs are ascending.
    """
    return col(node_col) if iteration < 2 else xxhash64(node_col, lit(iteration // 2))


def _propagate_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each ``node`` with itself or a neighbour, whichever has the lowest priority value."""
    edge_label = when(
        _node_priority("a", iteration) <= _node_priority("b", iteration), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), edge_label.alias("label")
    )
    best_label = min_by("label", _node_priority("label", iteration)).alias("label")
    # Stage as a table: a checkpoint inherits Spark's size estimate, which each iteration cubes.
    return stage_as_table(candidates.groupBy("node").agg(best_label))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component`` (the lowest node ID in
    it) and ``component_size``. Nodes with only self-loops are excluded.

    Each iteration merges nodes into a neighbour and drops the resulting self-loops, so the graph
    shrinks quickly. A node's neighbours are never collected in a single task.
    """
    remaining_edges, edge_count = _distinct_edges(edges, *edges.columns)
    label_history = []
    while edge_count or not label_history:
        labels = _propagate_labels(remaining_edges, len(label_history))
        label_history.append(labels)
        lookups = {side: labels.toDF(side, f"new_{side}") for side in ("a", "b")}
        relabelled_edges = lookup_join(remaining_edges, lookups, spread_by=("a", "b"))
        remaining_edges, edge_count = _distinct_edges(
            relabelled_edges, "new_a", "new_b"
        )

    roots = label_history.pop()
    for labels in reversed(label_history):
        with_roots = lookup_join(
            labels, {"label": roots.toDF("label", "root")}, spread_by="node"
        )
        roots = with_roots.select("node", coalesce("root", "label").alias("label"))
    return with_group_totals(
        stage(roots),
        "label",
        "node",
        component=F.min("node"),
        component_size=count(lit(1)),
    ).drop("label")


def build_group_edges(
    members: DataFrame, group_cols: tuple[str, ...], node_col: str
) -> DataFrame:
    """Connect each group with one edge from every member to the group's lowest node ID."""
    return with_group_totals(
        stage(members), group_cols, node_col, hub=F.min(node_col)
    ).select(node_col, "hub")
