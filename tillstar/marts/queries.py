"""Dataset query entry points for the reports and their most commonly used slices.

Slices are computed directly from the star schema and skip work their output does not need.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.marts import distributions, entities, trends
from tillstar.marts.catalog import REVENUE_REPORTS, build_reports
from tillstar.sources.dataset import read_records
from tillstar.sources.warehouse import Warehouse
from tillstar.star.model import Star


def report_product_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Return units, revenue, rating and reviews per product, with rank and category revenue."""
    return entities.product_sales(Star.at(spark, dataset))


def report_customer_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Return spending per customer, with rank and country totals."""
    return entities.customer_sales(Star.at(spark, dataset))


def report_store_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue per store, with rank, city revenue and country revenue."""
    return entities.store_sales(Star.at(spark, dataset))


def report_supplier_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue, units and average list price per supplier, with rank and country revenue."""
    return entities.supplier_sales(Star.at(spark, dataset))


def report_seller_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue per seller, with rank and country revenue."""
    return entities.seller_sales(Star.at(spark, dataset))


def top_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return entities.product_sales(Star.at(spark, dataset), top=10)


def top_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 10 customers by total spending."""
    return entities.customer_sales(Star.at(spark, dataset), top=10)


def top_stores(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 5 stores by revenue."""
    return entities.store_sales(Star.at(spark, dataset), top=5)


def top_suppliers(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 5 suppliers by revenue."""
    return entities.supplier_sales(Star.at(spark, dataset), top=5)


def category_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue per product category, matching the product report."""
    return distributions.product_categories(Star.at(spark, dataset))


def customer_country_distribution(spark: SparkSession, dataset: str) -> DataFrame:
    """Return purchasing customer counts and spending per country, matching the customer report."""
    return distributions.customer_countries(Star.at(spark, dataset))


def store_city_distribution(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue per city with country totals, matching the store report."""
    return distributions.store_cities(Star.at(spark, dataset))


def supplier_country_distribution(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue per supplier country, matching the supplier report."""
    return distributions.supplier_countries(Star.at(spark, dataset))


def revenue_cube(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue by year, store country and product category, with all subtotals."""
    return trends.revenue_cube(Star.at(spark, dataset))


def top_products_by_country_month(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the 10 best-selling products per store country and month."""
    return trends.top_products_by_country_month(Star.at(spark, dataset))


def category_month_growth(spark: SparkSession, dataset: str) -> DataFrame:
    """Return month-over-month and year-over-year growth per category, filling missing months."""
    return trends.category_month_growth(Star.at(spark, dataset))


def product_rolling_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Return daily revenue per source product, with rolling and year-to-date totals."""
    return trends.product_rolling_revenue(Star.at(spark, dataset))


def revenue_bridge(spark: SparkSession, dataset: str) -> DataFrame:
    """Break down monthly sales at list price into discounts, returns and net revenue."""
    return trends.revenue_bridge(Star.at(spark, dataset))
