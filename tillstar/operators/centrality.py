"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared baskets.

In each iteration, an item sends its *rate* (score per unit of weight) along all its edges. Edges
are materialized only for small baskets. In a large basket, an item receives the sum of all rates
minus its own, so the cost of an iteration is linear in the basket size rather than quadratic.

Edges far outnumber items, so they keep their partitioning across iterations. Only the rates and
each task's partial sums are shuffled.
"""

import math
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillstar.operators.baskets import Baskets
from tillstar.operators.joins import lookup_join, with_group_totals
from tillstar.operators.sizing import get_broadcast_threshold
from tillstar.operators.staging import stage_and_observe, stage_as_table

# Salt an item's edges into buckets of about this size to spread high-degree nodes across tasks.
_LINKS_PER_PART = 4096
# Each task emits one partial sum per target item, so fewer, larger tasks minimize the shuffle.
_EDGES_PER_TASK = 16_000_000
# Estimated size of a row holding an item or basket and its rate.
_RATE_ROW_BYTES = 64
_MAX_ITERATIONS = 100
# A checkpoint inherits Spark's size estimate, which each iteration may square. Staging as a table
# resets the estimate.
_ITERATIONS_PER_CHECKPOINT = 5


def _part_count() -> Column:
    return ceil(col("neighbour_count") / _LINKS_PER_PART)


class _Graph:
    """Item co-occurrence graph that computes the PageRank contributions for each iteration.

    ``nodes`` has one row per ``item``, with its ``total_weight`` and ``neighbour_count``.
    """

    def __init__(self, baskets: Baskets):
        self._baskets = baskets
        self._spark = baskets.large.sparkSession
        pairs = baskets.small_pairs().groupBy("a", "b").count()
        directed_edges = [
            struct(col(x).alias("item"), col(y).alias("target"))
            for x, y in ("ab", "ba")
        ]
        self._links = stage_as_table(
            pairs.select(inline(array(*directed_edges)), col("count").alias("weight"))
        )
        self.nodes, metrics = stage_and_observe(
            self._linked_items(), size=count(lit(1)), weight=F.sum("total_weight")
        )
        self.size = metrics["size"]
        self.weight = metrics["weight"]
        num_cores = self._spark.sparkContext.defaultParallelism
        self._tasks = max(num_cores, math.ceil(self._links.count() / _EDGES_PER_TASK))
        self._placed_links = self._place_links()

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._placed_links.unpersist()

    def inflows(self, scores: DataFrame) -> DataFrame:
        """Return partial contributions: sum ``inflow`` by ``item`` to get the total it receives."""
        edge_inflows = self._along_links(scores)
        return (
            edge_inflows.union(self._in_large_baskets(scores))
            if self._baskets.large_count
            else edge_inflows
        )

    def _linked_items(self) -> DataFrame:
        partials = self._links.select("item", "weight")
        if self._baskets.large_count:
            basket_items = with_group_totals(
                self._baskets.large, "basket", "item", weight=count(lit(1)) - 1
            )
            partials = partials.union(basket_items.select("item", "weight"))
            neighbour_counts = self._baskets.partner_counts().toDF("item", "neighbours")
            partials = partials.unionByName(neighbour_counts, allowMissingColumns=True)
        else:
            partials = partials.withColumn("neighbours", lit(1))
        agg_exprs = F.sum("weight").alias("total_weight"), F.sum("neighbours").alias(
            "neighbour_count"
        )
        return partials.groupBy("item").agg(*agg_exprs).filter("total_weight > 0")

    def _are_few(self, row_count: int) -> bool:
        return row_count * _RATE_ROW_BYTES <= get_broadcast_threshold(self._spark)

    def _along_links(self, scores: DataFrame) -> DataFrame:
        salts = explode(sequence(lit(0), _part_count() - 1)).alias("part")
        rates = scores.select("item", "rate", salts).repartition(
            self._tasks, "item", "part"
        )
        edge_rates = self._placed_links.join(rates.hint("merge"), ["item", "part"])
        return edge_rates.selectExpr("target AS item", "rate * weight AS inflow")

    def _in_large_baskets(self, scores: DataFrame) -> DataFrame:
        def join_by_size(
            df: DataFrame, join_key: str, lookup_df: DataFrame, lookup_row_count: int
        ) -> DataFrame:
            if self._are_few(lookup_row_count):
                return df.join(broadcast(lookup_df), join_key)
            return lookup_join(
                df, {join_key: lookup_df}, spread_by=("basket", "item")
            ).dropna()

        item_rates = join_by_size(
            self._baskets.large, "item", scores.select("item", "rate"), self.size
        )
        basket_totals = item_rates.groupBy("basket").agg(
            F.sum("rate").alias("all_rates")
        )
        with_totals = join_by_size(
            item_rates, "basket", basket_totals, self._baskets.large_count
        )
        return with_totals.selectExpr("item", "all_rates - rate AS inflow")

    def _place_links(self) -> DataFrame:
        """Cache the edges, partitioned and sorted for the sort-merge join with the rates.

        A staged table would lose both the partitioning and the sort order. If an executor is lost,
        its cached partitions are recomputed from the edge table.
        """
        salt_counts = self.nodes.select("item", _part_count().alias("parts"))
        salt = pmod(xxhash64("target"), coalesce("parts", lit(1)))
        cached_edges = (
            lookup_join(
                self._links,
                {"item": salt_counts.filter("parts > 1")},
                spread_by="target",
            )
            .select("item", salt.alias("part"), "target", "weight")
            .repartition(self._tasks, "item", "part")
            .sortWithinPartitions("item", "part")
            .persist()
        )
        # Materialize the cache; the planner ignores its partitioning and ordering until then.
        cached_edges.count()
        return cached_edges


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev acceleration weight for each iteration.

    On a symmetric graph, this converges in a quarter of the iterations.
    """
    yield 1.0
    weight = 2.0
    for _ in range(_MAX_ITERATIONS):
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def basket_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each connected ``item`` with its ``neighbour_count`` and ``score``. Scores sum to 1.

    Iteration stops when the maximum residual is at most ``tolerance`` times the per-item teleport
    probability. This guarantees that each score is within ``tolerance`` of its true value.
    """
    with closing(_Graph(baskets)) as graph:
        return _iterate_until_converged(graph, damping, tolerance)


def _iterate_until_converged(
    graph: _Graph, damping: float, tolerance: float
) -> DataFrame:
    if not graph.size:
        return graph.nodes.select("item", "neighbour_count", lit(0.0).alias("score"))

    teleport = (1 - damping) / graph.size
    previous_score = col("previous")
    updated_score = teleport + damping * col("inflow")
    max_residual = F.max(F.abs(col("settled") - previous_score))
    # All columns but inflow are non-null only in the item's own row, so summing preserves them.
    agg_exprs = [
        F.sum(n).alias(n)
        for n in (*graph.nodes.columns[1:], "score", "previous", "inflow")
    ]

    # On a symmetric graph, a node's share of the total weight is a good initial estimate.
    initial_score = teleport + damping * col("total_weight") / graph.weight
    scores = graph.nodes.withColumns(
        {"score": initial_score, "previous": lit(0.0), "settled": initial_score}
    )
    for iteration, acceleration in enumerate(_chebyshev_weights(damping), 1):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = stage_as_table(scores)
        with_rates = scores.withColumn("rate", expr("score / total_weight"))
        scores, metrics = stage_and_observe(with_rates, error=max_residual)
        if metrics["error"] <= tolerance * teleport:
            return scores.selectExpr("item", "neighbour_count", "settled AS score")
        scores = (
            scores.unionByName(graph.inflows(scores), allowMissingColumns=True)
            .groupBy("item")
            .agg(*agg_exprs)
            .select(
                *graph.nodes.columns,
                (
                    previous_score + acceleration * (updated_score - previous_score)
                ).alias("score"),
                col("score").alias("previous"),
                updated_score.alias("settled"),
            )
        )
    raise ArithmeticError(f"The scores did not settle within {_MAX_ITERATIONS} steps")
