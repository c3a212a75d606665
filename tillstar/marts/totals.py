"""Base sales aggregations shared by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillstar.functions.money import exact_sum
from tillstar.operators.sizing import fits_broadcast
from tillstar.schema import PRODUCT
from tillstar.star.model import Star

TOTAL_COLUMNS = ("amount", "priced_orders", "order_count", "total_units_sold")


def aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate sales by ``keys`` into the exact unrounded ``amount``, ``priced_orders`` (orders
    with a non-null price), ``order_count`` and ``total_units_sold``.

    Reports aggregate facts by their foreign keys before joining dimensions. The join then
    processes one row per entity instead of one per sale, which also avoids key skew.
    """
    return sales.groupBy(*keys).agg(
        exact_sum("sale_total_price").alias("amount"),
        count("sale_total_price").alias("priced_orders"),
        count(lit(1)).alias("order_count"),
        F.sum("sale_quantity").alias("total_units_sold"),
    )


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up unrounded ``aggregate_sales`` output to a coarser grain without losing precision."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def aggregate_sales_by_category(star: Star, sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by ``product_category`` and low-cardinality keys such as month and country.

    If the product dimension is too large to broadcast, pre-aggregate by product before the join.
    """
    categories = star.dimension(PRODUCT).select("product_key", "product_category")
    group_cols = (*keys, "product_category")
    if fits_broadcast(categories):
        return aggregate_sales(
            sales.join(categories, "product_key", "left"), *group_cols
        )
    product_totals = aggregate_sales(sales, *keys, "product_key")
    return roll_up(product_totals.join(categories, "product_key", "left"), *group_cols)
