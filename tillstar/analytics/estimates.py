"""Sketch-based approximate aggregations: one pass, with shuffle size independent of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tillstar.functions.dates import month_start
from tillstar.functions.hashing import business_key_text
from tillstar.operators.frames import coalesce_to_cores, repartition_small_input
from tillstar.schema import ENTITIES
from tillstar.star.model import Star
from tillstar.star.records import type_records

# HyperLogLog with 2^14 registers: a standard error of 0.8%, and exact for small counts.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many items bounds the error in a product's count to 0.03% of all orders.
_MAX_ITEMS_TRACKED = 10_000


def estimate_dimension_sizes(records: DataFrame) -> DataFrame:
    """Estimate the cardinality of each dimension that would be built from the records."""
    business_keys = type_records(repartition_small_input(records)).select(
        [business_key_text(entity.attributes).alias(entity.name) for entity in ENTITIES]
    )
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(c, _HLL_BITS)).alias(c)
        for c in business_keys.columns
    ]
    return (
        coalesce_to_cores(business_keys)
        .agg(count(lit(1)).alias("record_count"), *estimates)
        .unpivot("record_count", business_keys.columns, "entity", "member_estimate")
        .select("entity", "record_count", "member_estimate")
    )


def estimate_distinct_customers(star: Star) -> DataFrame:
    """Count orders and estimate distinct customers per store and ``period`` (each month, each
    year and 'all'). Longer periods are rolled up by merging the monthly sketches."""
    monthly_sketches = (
        star.dated_sales()
        .groupBy("store_key", month_start("sale_date").alias("month"))
        .agg(
            count(lit(1)).alias("orders"),
            hll_sketch_agg("sale_customer_id", _HLL_BITS).alias("sketch"),
        )
    )
    periods = array(
        *(date_format("month", fmt) for fmt in ("yyyy-MM", "yyyy")), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("store_key", "period")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate"),
        )
    )


def estimate_amount_quantiles(star: Star) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts per store, without interpolation."""
    quantiles = percentile_approx(
        "sale_total_price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        star.facts.filter(col("sale_total_price").isNotNull())
        .groupBy("store_key")
        .agg(
            count(lit(1)).alias("priced_orders"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_best_sellers(star: Star, min_share: float = 0.0015) -> DataFrame:
    """Return source products whose estimated share of all orders is at least ``min_share``."""
    k = lit(int(1 / min_share) + 1)
    top_k = call_function(
        "approx_top_k", col("sale_product_id"), k, lit(_MAX_ITEMS_TRACKED)
    )
    return (
        coalesce_to_cores(star.facts.dropna(subset="sale_product_id"))
        .agg(top_k.alias("leaders"), count(lit(1)).alias("total_orders"))
        .select(
            inline("leaders").alias("sale_product_id", "order_estimate"), "total_orders"
        )
        .filter(col("order_estimate") >= min_share * col("total_orders"))
    )
