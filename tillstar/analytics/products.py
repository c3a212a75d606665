"""Product analytics: ABC classification and market basket analysis."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, desc, lit, size, when

from tillstar.functions.money import from_cents, to_cents
from tillstar.marts.totals import aggregate_sales
from tillstar.operators.baskets import Baskets
from tillstar.operators.centrality import basket_pagerank
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import with_running_totals
from tillstar.operators.staging import stage
from tillstar.star.model import Star

# A product qualifies for a class if higher-ranked products total under this percentage of revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def assign_abc_classes(star: Star) -> DataFrame:
    """Rank products with positive revenue and add their cumulative share and ABC class."""
    cents = to_cents("amount").alias("cents")
    products = aggregate_sales(star.facts, "product_key").select("product_key", cents)
    ranked = with_running_totals(
        products.filter(col("cents") > 0),
        [desc("cents"), "product_key"],
        revenue_rank=lit(1),
        through=col("cents"),
    )
    with_total = ranked.withColumn("total", ranked.agg(F.sum("cents")).scalar())
    preceding_total = (col("through") - col("cents")).cast("decimal(22,0)")
    total = col("total").cast("decimal(22,0)")
    classes = [
        when(preceding_total * 100 < total * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    ]
    return with_total.select(
        "product_key",
        from_cents("cents").alias("revenue"),
        "revenue_rank",
        (col("through") / col("total")).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def build_visit_baskets(star: Star) -> Baskets:
    """Group source products into one basket per visit (customer, store and date)."""
    return Baskets(
        star.facts, ["sale_customer_id", "store_key", "date_key"], "sale_product_id"
    )


def find_copurchased_pairs(star: Star, min_baskets: int = 3) -> DataFrame:
    """Find product pairs bought together. ``lift`` is observed over expected co-occurrence."""
    baskets = build_visit_baskets(star)
    lookups = {
        side: baskets.item_counts.toDF(side, f"baskets_{side}") for side in ("a", "b")
    }
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    return lookup_join(
        stage(baskets.frequent_pairs(min_baskets)), lookups, spread_by=("a", "b")
    ).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("baskets").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        (col("baskets") * float(baskets.count) / marginal_product).alias("lift"),
    )


def frequent_sets(
    star: Star, support_divisor: int = 10_000, min_baskets: int = 3
) -> DataFrame:
    """Find bundle candidates: frequent itemsets with support of at least ``1 / support_divisor``."""
    baskets = build_visit_baskets(star)
    return baskets.frequent_sets(
        max(min_baskets, math.ceil(baskets.count / support_divisor))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        (col("baskets") / baskets.count).alias("support"),
    )


def centrality(star: Star) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return basket_pagerank(build_visit_baskets(star)).withColumnRenamed(
        "item", "sale_product_id"
    )
