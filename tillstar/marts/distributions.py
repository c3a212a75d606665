"""Group totals of the entity reports, with one row per group and no entity ranking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillstar.functions.money import from_cents
from tillstar.marts.entities import aggregate_sales_by_entity
from tillstar.schema import CUSTOMER, PRODUCT, STORE, SUPPLIER
from tillstar.star.model import Star


def product_categories(star: Star) -> DataFrame:
    """Aggregate revenue by product category."""
    revenue = from_cents(F.sum("cents")).alias("category_revenue")
    return (
        aggregate_sales_by_entity(star, PRODUCT)
        .groupBy("product_category")
        .agg(revenue)
    )


def customer_countries(star: Star) -> DataFrame:
    """Count customers with purchases and sum their spending by country."""
    customer_count = count("customer_key").alias("country_customer_count")
    total_spent = from_cents(F.sum("cents")).alias("country_total_spent")
    return (
        aggregate_sales_by_entity(star, CUSTOMER)
        .groupBy("customer_country")
        .agg(customer_count, total_spent)
    )


def store_cities(star: Star) -> DataFrame:
    """Aggregate revenue by city, with country totals. The window runs over one row per city."""
    city_cents = F.sum("cents")
    country_cents = F.sum(city_cents).over(Window.partitionBy("store_country"))
    return (
        aggregate_sales_by_entity(star, STORE)
        .groupBy("store_city", "store_country")
        .agg(
            from_cents(city_cents).alias("city_revenue"),
            from_cents(country_cents).alias("country_revenue"),
        )
    )


def supplier_countries(star: Star) -> DataFrame:
    """Aggregate revenue by supplier country."""
    revenue = from_cents(F.sum("cents")).alias("supplier_country_revenue")
    return (
        aggregate_sales_by_entity(star, SUPPLIER)
        .groupBy("supplier_country")
        .agg(revenue)
    )
