"""Item co-occurrence counts and frequent itemsets for baskets of any size.

A basket of n items has n^2 / 2 pairs, so the strategy depends on its size. Counts are always exact:

* A *small* basket is an array of at most 64 items, whose pairs are aggregated before the shuffle.
* A *large* basket is never exploded into pairs. Its pairs are counted in tiles of the item-by-item
  matrix, and each task emits only the requested pairs (see ``pair_matrix``).

Spark's FP-growth is not used because it requires each basket to fit in a single row.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillstar.operators.frames import union_all
from tillstar.operators.joins import lookup_join
from tillstar.operators.pair_matrix import PairMatrix
from tillstar.operators.sizing import stage_and_size
from tillstar.operators.staging import stage, stage_and_count

SMALL_BASKET_SIZE = 64
TILE_SIZE = 512


def _explode_with_successors(
    df: DataFrame, items_col: str, *keep_cols: str
) -> DataFrame:
    """Explode a sorted array into one row per ``item`` that has successors, listed in ``later``."""
    successors = F.slice(items_col, col("place") + 2, size(items_col))
    return (
        df.select(*keep_cols, items_col, posexplode(items_col).alias("place", "item"))
        .filter(col("place") + 1 < size(items_col))
        .select(*keep_cols, "item", successors.alias("later"))
    )


class Baskets:
    """Sets of distinct ``item`` values, built by grouping ``lines`` by ``basket_cols``.

    The first column of ``lines`` should identify each line, as it is used to salt skewed baskets.
    ``large`` has one row per ``basket`` and ``item`` of the ``large_count`` large baskets.
    """

    def __init__(
        self,
        lines: DataFrame,
        basket_cols: Sequence[str],
        item: str,
        small_basket: int = SMALL_BASKET_SIZE,
        tile_size: int = TILE_SIZE,
    ):
        self._tile_size = tile_size
        lines = lines.dropna(subset=[*basket_cols, item]).withColumn(
            "item", col(item).cast("long")
        )
        large_baskets, self.large_count = stage_and_count(
            lines.groupBy(*basket_cols).count().filter(col("count") > small_basket)
        )
        flagged_lines = lookup_join(
            lines, {tuple(basket_cols): large_baskets}, spread_by=lines.columns[0]
        )
        self._small, small_count = stage_and_count(
            flagged_lines.filter(isnull("count"))
            .groupBy(*basket_cols)
            .agg(sort_array(collect_set("item")).alias("items"))
            .select("items")
        )
        self.count = small_count + self.large_count
        large_lines = flagged_lines.dropna(subset="count").select(
            struct(*basket_cols).alias("basket"), "item"
        )
        # limit(0) lets Catalyst prune every plan branch that reads from this DataFrame.
        self.large = (
            stage(large_lines.distinct()) if self.large_count else large_lines.limit(0)
        )

    @cached_property
    def item_counts(self) -> DataFrame:
        """The number of ``baskets`` that contain each ``item``."""
        small_basket_items = self._small.select(explode("items").alias("item"))
        all_items = small_basket_items.unionByName(self.large.select("item"))
        return stage(all_items.groupBy("item").agg(count(lit(1)).alias("baskets")))

    def small_pairs(self) -> DataFrame:
        """Return item pairs (``a`` < ``b``), with one row per small basket that contains both."""
        exploded = _explode_with_successors(self._small, "items")
        return exploded.select(col("item").alias("a"), explode("later").alias("b"))

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return item pairs (``a`` < ``b``) that co-occur in at least ``min_count`` ``baskets``."""
        pair_counts, matrix = self._pair_counts(min_count)
        pairs = pair_counts.filter(col("baskets") >= min_count)
        return pairs.union(matrix.pairs(min_count)) if matrix else pairs

    def partner_counts(self) -> DataFrame:
        """Return partial counts: sum ``partners`` by ``item`` to count its co-occurring items."""
        pair_counts, matrix = self._pair_counts(1)
        counts = pair_counts.selectExpr(
            "explode(array(a, b)) AS item", "1L AS partners"
        )
        return counts.union(matrix.partner_counts()) if matrix else counts

    def frequent_sets(self, min_count: int) -> DataFrame:
        """Return sorted itemsets of two or more ``items`` in at least ``min_count`` ``baskets``."""
        return union_all(self._frequent_sets_by_size(min_count))

    def _frequent_sets_by_size(self, min_count: int) -> Iterator[DataFrame]:
        """Yield the frequent itemsets of each size, extending them one item at a time.

        Each row of ``candidates`` holds a frequent ``prefix`` in one basket, and the basket's
        ``next`` items that form a frequent pair with every item in that prefix.
        """
        pairs = stage(self.frequent_pairs(min_count))
        yield pairs.select(array("a", "b").alias("items"), "baskets")
        # Array sizes are bounded by the number of frequent items: at most total lines / min_count.
        partners = stage(
            pairs.groupBy(col("a").alias("item")).agg(
                sort_array(collect_list("b")).alias("partners")
            )
        )

        def extend_prefixes(candidates: DataFrame) -> DataFrame:
            exploded = _explode_with_successors(candidates, "next", "prefix")
            return (
                lookup_join(exploded, {"item": partners}, spread_by=("prefix", "later"))
                .dropna(subset="partners")
                .select(
                    array_append("prefix", col("item")).alias("prefix"),
                    array_intersect("partners", "later").alias("next"),
                )
            )

        empty_prefix = array().cast("array<bigint>").alias("prefix")
        candidates = extend_prefixes(
            self._small.select(empty_prefix, col("items").alias("next"))
        )
        if self.large_count:
            candidates = candidates.unionByName(
                self._partners_in_large_baskets(partners)
            )
        while True:
            candidates = stage(extend_prefixes(candidates).filter(size("next") > 0))
            itemsets, itemset_count = stage_and_count(
                candidates.select("prefix", explode("next").alias("item"))
                .groupBy(array_append("prefix", col("item")).alias("items"))
                .agg(count(lit(1)).alias("baskets"))
                .filter(col("baskets") >= min_count)
            )
            yield itemsets
            if itemset_count < 2:
                return
            prefixes = itemsets.select(
                F.slice("items", 1, size("items") - 1).alias("prefix")
            )
            lookups = {"prefix": prefixes.groupBy("prefix").count()}
            candidates = (
                lookup_join(candidates, lookups, spread_by="next")
                .filter("count > 1")
                .drop("count")
            )

    def _pair_counts(self, min_item_count: int) -> tuple[DataFrame, PairMatrix | None]:
        """Count the ``baskets`` that contain each pair, split between a DataFrame and a matrix.

        A pair is in the matrix if both items occur in large baskets, otherwise in the DataFrame.
        Items in fewer than ``min_item_count`` baskets may be omitted.
        """
        filtered_counts = self.item_counts.filter(col("baskets") >= min_item_count)
        frequent_items, can_broadcast = stage_and_size(filtered_counts)
        pairs = self.small_pairs()
        # Prune infrequent items from small baskets only if a broadcast join avoids the shuffle.
        for side in ("a", "b") if can_broadcast else ():
            pairs = pairs.join(
                broadcast(frequent_items.withColumnRenamed("item", side)),
                side,
                "left_semi",
            )
        counts = pairs.groupBy("a", "b").agg(count(lit(1)).alias("baskets"))
        if not self.large_count:
            return counts, None

        basket_items = stage(
            lookup_join(
                self.large, {"item": frequent_items}, spread_by="basket"
            ).dropna()
        )
        matrix_items, item_count = stage_and_count(basket_items.groupBy("item").count())
        lookups = {
            side: matrix_items.toDF(side, f"large_{side}") for side in ("a", "b")
        }
        flagged_pairs = stage(lookup_join(stage(counts), lookups, spread_by=("a", "b")))
        in_matrix = isnotnull("large_a") & isnotnull("large_b")
        num_tiles = max(1, math.ceil(item_count / self._tile_size))
        matrix = PairMatrix(basket_items, flagged_pairs.filter(in_matrix), num_tiles)
        return flagged_pairs.filter(~in_matrix).select(counts.columns), matrix

    def _partners_in_large_baskets(self, partners: DataFrame) -> DataFrame:
        """Build single-item prefixes and their ``next`` items for large baskets.

        Starts from the frequent pairs to avoid exploding each basket into all of its pairs.
        """
        return (
            lookup_join(self.large, {"item": partners}, spread_by="basket")
            .select(
                "basket",
                array("item").alias("prefix"),
                explode("partners").alias("item"),
            )
            .join(self.large, ["basket", "item"], "left_semi")
            .groupBy("basket", "prefix")
            .agg(sort_array(collect_list("item")).alias("next"))
            .drop("basket")
        )
