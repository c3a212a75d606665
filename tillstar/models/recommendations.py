"""Item-to-item recommendations of products that a customer has not bought yet.

The model counts how often products co-occur within a window of a customer's purchases. Each
purchased product votes for its neighbours in proportion to their co-occurrence share. The
remaining weight, which dominates for products with few buyers, goes to a popularity prior. Neither
all pairs of a customer's products nor the customer-product cross join is ever materialized, so the
high-volume walk-in account needs no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tillstar.analytics.customers import get_sales_with_customer_id
from tillstar.operators.frames import get_shuffle_partitions
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import with_row_numbers, top_rows_per_group
from tillstar.operators.staging import stage, stage_and_observe
from tillstar.star.model import Star

CUSTOMER_ID, PRODUCT_ID = PURCHASE = ("sale_customer_id", "sale_product_id")

# Number of consecutive purchases by one customer that are treated as co-occurring.
COOCCURRENCE_WINDOW_SIZE = 12
# Weight of the popularity prior, as a pseudo-count of observed neighbours.
PRIOR_NEIGHBOURS = 100
# Co-occurrence shares below this are dropped as noise, which caps a product at 200 neighbours.
MIN_SHARE = 0.005
_RANKS_PER_ROW = 1000


def _purchase_history(star: Star, holdout_days: int) -> DataFrame:
    """Return the distinct (customer, product) pairs first bought before the holdout period."""
    purchases, metrics = stage_and_observe(
        get_sales_with_customer_id(star)
        .dropna(subset=PRODUCT_ID)
        .groupBy(*PURCHASE)
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        ),
        today=F.max("last_date"),
    )
    age_days = datediff(lit(metrics["today"]), "first_date")
    return purchases.filter(age_days >= holdout_days).drop("last_date")


def _count_cooccurrences(history: DataFrame) -> DataFrame:
    """Count how often each product and ``neighbour`` share a window of a customer's purchases."""
    numbered = with_row_numbers(history, [CUSTOMER_ID, "first_date", PRODUCT_ID], "row")
    return (
        numbered.groupBy(CUSTOMER_ID, floor(col("row") / COOCCURRENCE_WINDOW_SIZE))
        .agg(collect_list(PRODUCT_ID).alias("run"))
        .select(explode("run").alias(PRODUCT_ID), "run")
        .select(
            PRODUCT_ID, explode(array_remove("run", col(PRODUCT_ID))).alias("neighbour")
        )
        .groupBy(PRODUCT_ID, "neighbour")
        .count()
    )


def _build_product_stats(history: DataFrame) -> DataFrame:
    """Return each product's sales rank (``place``), share of purchases (``popularity``),
    neighbour weights (``votes``) and the weight left for the popularity prior (``open``).
    """
    cooccurrences = stage(_count_cooccurrences(history))
    smoothed_total = (F.sum("count") + PRIOR_NEIGHBOURS).alias("total")
    totals = stage(cooccurrences.groupBy(PRODUCT_ID).agg(smoothed_total))
    vote = struct(
        col("neighbour").alias(PRODUCT_ID), expr("count / total").alias("vote")
    )
    votes = (
        lookup_join(cooccurrences, {PRODUCT_ID: totals}, spread_by="neighbour")
        .filter(vote["vote"] >= MIN_SHARE)
        .groupBy(PRODUCT_ID)
        .agg(collect_list(vote).alias("votes"))
    )
    products, metrics = stage_and_observe(
        history.groupBy(PRODUCT_ID)
        .count()
        .join(totals, PRODUCT_ID, "left")
        .join(votes, PRODUCT_ID, "left"),
        purchases=F.sum("count"),
    )
    return with_row_numbers(products, [desc("count"), PRODUCT_ID], "place").select(
        PRODUCT_ID,
        "place",
        (col("count") / metrics["purchases"]).alias("popularity"),
        "votes",
        coalesce(PRIOR_NEIGHBOURS / col("total"), lit(1.0)).alias("open"),
    )


def _popular_candidates(
    customer_stats: DataFrame, product_stats: DataFrame, count: int
) -> DataFrame:
    """Return enough best sellers per customer to include ``count`` that they have not bought.

    Rank ranges are repartitioned to avoid skew from accounts that bought much of the catalogue.
    """
    start_rank = col("first")
    max_rank = col("owned") + count
    ranks = (
        customer_stats.withColumn(
            "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .repartition(
            get_shuffle_partitions(customer_stats.sparkSession), CUSTOMER_ID, "first"
        )
        .withColumn(
            "places",
            sequence(start_rank, least(start_rank + _RANKS_PER_ROW - 1, max_rank)),
        )
        .select(CUSTOMER_ID, explode("places").alias("place"))
    )
    lookups = {"place": product_stats.select("place", PRODUCT_ID)}
    return lookup_join(ranks, lookups, spread_by=CUSTOMER_ID).select(*PURCHASE).dropna()


def recommend(star: Star, count: int = 10, holdout_days: int = 180) -> DataFrame:
    """Return the top ``count`` products per customer, with ``position`` by descending ``score``.

    The last ``holdout_days`` are excluded from training so they can be used for evaluation.
    """
    history = _purchase_history(star, holdout_days)
    product_stats = _build_product_stats(history)
    enriched_history = lookup_join(
        history, {PRODUCT_ID: product_stats}, spread_by=CUSTOMER_ID
    )
    customer_stats = stage(
        enriched_history.groupBy(CUSTOMER_ID).agg(
            F.count("*").alias("owned"), F.sum("open").alias("open")
        )
    )
    candidates = (
        enriched_history.select(CUSTOMER_ID, inline("votes"))
        .union(
            _popular_candidates(customer_stats, product_stats, count).withColumn(
                "vote", lit(0.0)
            )
        )
        .groupBy(*PURCHASE)
        .agg(F.sum("vote").alias("votes"))
        .join(history, list(PURCHASE), "left_anti")
    )
    lookups = {
        CUSTOMER_ID: customer_stats,
        PRODUCT_ID: product_stats.select(PRODUCT_ID, "popularity"),
    }
    scored = lookup_join(stage(candidates), lookups, spread_by=PURCHASE).withColumn(
        "score", expr("round((votes + open * popularity) / owned, 12)")
    )
    sort_order = [desc("score"), PRODUCT_ID]
    return top_rows_per_group(
        scored, [CUSTOMER_ID], sort_order, count, "position"
    ).select(CUSTOMER_ID, col("position").cast("int"), PRODUCT_ID, "score")
