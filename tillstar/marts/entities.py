"""Sales reports with one row per product, customer, seller, store or supplier.

Every key in the fact table gets a row, with null attributes if its dimension row is missing.
Revenue is rounded to cents per entity. Ranks and group totals use the rounded values so they can
be reconciled against the report's own rows. Ties are broken by ascending key.

``top`` limits a report to its top N rows. Group totals still cover all entities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, when

from tillstar.functions.money import (
    to_decimal,
    from_cents,
    mean_amount,
    to_amount,
    to_cents,
)
from tillstar.functions.text import full_name
from tillstar.marts.totals import TOTAL_COLUMNS, aggregate_sales
from tillstar.operators.league_table import with_ranks_and_totals
from tillstar.operators.ranking import SortOrder
from tillstar.operators.sizing import stage_and_size
from tillstar.schema import CUSTOMER, PRODUCT, SELLER, STORE, Entity
from tillstar.star.model import Star


def aggregate_sales_by_entity(star: Star, entity: Entity) -> DataFrame:
    """Run ``aggregate_sales`` by entity key, adding revenue in ``cents`` and entity attributes."""
    totals = aggregate_sales(star.facts, entity.key).withColumn(
        "cents", to_cents("amount")
    )
    return star.describe(totals, *entity.attributes)


def product_totals(star: Star) -> DataFrame:
    """Aggregate sales by product and select the columns used by the product reports.

    Rating and reviews count once per sale. Both are constant for a product key, so the average
    rating equals the product's rating and the review total is reviews times order count.
    """
    return aggregate_sales_by_entity(star, PRODUCT).select(
        "product_key",
        "product_name",
        "product_category",
        "total_units_sold",
        "cents",
        "order_count",
        to_amount(to_decimal("product_rating")).alias("avg_rating"),
        (col("product_reviews") * col("order_count")).alias("total_reviews"),
    )


def _revenue_sort_order(key: str) -> SortOrder:
    return [desc_nulls_last("cents"), key]


def _avg_check() -> Column:
    return mean_amount("amount", "priced_orders").alias("avg_check")


def product_sales(star: Star, top: int | None = None) -> DataFrame:
    """Return units, revenue, rating and reviews per product, ranked by units, then revenue."""
    rank_specs = {
        "sales_rank": [
            desc_nulls_last("total_units_sold"),
            *_revenue_sort_order("product_key"),
        ]
    }
    group_aggs = {("product_category",): {"category_cents": F.sum("cents")}}
    # Stage the totals so the product quality report can reuse them.
    return with_ranks_and_totals(
        star.staged(product_totals), rank_specs, group_aggs, top
    ).select(
        "product_key",
        "product_name",
        "product_category",
        "total_units_sold",
        from_cents("cents").alias("total_revenue"),
        "order_count",
        "sales_rank",
        from_cents("category_cents").alias("category_revenue"),
        "avg_rating",
        "total_reviews",
    )


def customer_sales(star: Star, top: int | None = None) -> DataFrame:
    """Return spending, order count and average order value per customer, with country totals."""
    customers = aggregate_sales_by_entity(star, CUSTOMER).select(
        "customer_key",
        full_name("customer_first_name", "customer_last_name").alias(
            "customer_full_name"
        ),
        "customer_email",
        "customer_country",
        "cents",
        "order_count",
        _avg_check(),
    )
    rank_specs = {"spending_rank": _revenue_sort_order("customer_key")}
    country_aggs = {
        "country_customer_count": count("customer_key"),
        "country_cents": F.sum("cents"),
    }
    group_aggs = {("customer_country",): country_aggs}
    return with_ranks_and_totals(
        stage_and_size(customers), rank_specs, group_aggs, top
    ).select(
        "customer_key",
        "customer_full_name",
        "customer_email",
        "customer_country",
        from_cents("cents").alias("total_spent"),
        "order_count",
        "avg_check",
        "spending_rank",
        "country_customer_count",
        from_cents("country_cents").alias("country_total_spent"),
    )


def seller_sales(star: Star, top: int | None = None) -> DataFrame:
    """Return revenue, order count and average order value per seller, with country revenue."""
    sellers = aggregate_sales_by_entity(star, SELLER).select(
        "seller_key",
        full_name("seller_first_name", "seller_last_name").alias("seller_full_name"),
        "seller_country",
        "cents",
        "order_count",
        _avg_check(),
    )
    rank_specs = {"revenue_rank": _revenue_sort_order("seller_key")}
    group_aggs = {("seller_country",): {"country_cents": F.sum("cents")}}
    return with_ranks_and_totals(
        stage_and_size(sellers), rank_specs, group_aggs, top
    ).select(
        "seller_key",
        "seller_full_name",
        "seller_country",
        from_cents("cents").alias("total_revenue"),
        "order_count",
        "avg_check",
        "revenue_rank",
        from_cents("country_cents").alias("country_revenue"),
    )


def store_sales(star: Star, top: int | None = None) -> DataFrame:
    """Return revenue, orders and average order value per store, with city and country revenue."""
    city_cols = ("store_city", "store_country")
    stores = aggregate_sales_by_entity(star, STORE).select(
        "store_key", "store_name", *city_cols, "cents", "order_count", _avg_check()
    )
    rank_specs = {"revenue_rank": _revenue_sort_order("store_key")}
    group_aggs = {
        city_cols: {"city_cents": F.sum("cents")},
        ("store_country",): {"country_cents": F.sum("cents")},
    }
    return with_ranks_and_totals(
        stage_and_size(stores), rank_specs, group_aggs, top
    ).select(
        "store_key",
        "store_name",
        *city_cols,
        from_cents("cents").alias("total_revenue"),
        "order_count",
        "avg_check",
        "revenue_rank",
        from_cents("city_cents").alias("city_revenue"),
        from_cents("country_cents").alias("country_revenue"),
    )


def _supplier_totals(star: Star) -> DataFrame:
    supplier_product_totals = aggregate_sales(star.facts, "supplier_key", "product_key")
    price = to_decimal("product_price")
    order_count = col("order_count")
    totals = (
        star.describe(supplier_product_totals, "product_price")
        .groupBy("supplier_key")
        .agg(
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
            F.sum(price * order_count).alias("list_prices"),
            F.sum(when(price.isNotNull(), order_count)).alias("listed_orders"),
        )
    )
    return star.describe(totals, "supplier_name", "supplier_country").withColumn(
        "cents", to_cents("amount")
    )


def supplier_sales(star: Star, top: int | None = None) -> DataFrame:
    """Return revenue, units and average list price per supplier, with country revenue.

    The average counts a product's price once per sale, regardless of quantity.
    """
    rank_specs = {"revenue_rank": _revenue_sort_order("supplier_key")}
    group_aggs = {("supplier_country",): {"country_cents": F.sum("cents")}}
    return with_ranks_and_totals(
        stage_and_size(_supplier_totals(star)), rank_specs, group_aggs, top
    ).select(
        "supplier_key",
        "supplier_name",
        "supplier_country",
        from_cents("cents").alias("total_revenue"),
        "total_units_sold",
        mean_amount("list_prices", "listed_orders").alias("avg_product_price"),
        "order_count",
        "revenue_rank",
        from_cents("country_cents").alias("supplier_country_revenue"),
    )
