"""Predefined analytics queries that run against a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import customers, estimates, identity, products, returns, stores
from tillstar.analytics.golden_records import ResolvedCustomers
from tillstar.schema import CUSTOMER
from tillstar.sources.dataset import read_records
from tillstar.star.model import Star


def product_abc_classes(spark: SparkSession, dataset: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(Star.at(spark, dataset))


def products_bought_together(spark: SparkSession, dataset: str) -> DataFrame:
    """Return product pairs bought together in at least three visits, with their lift."""
    return products.find_copurchased_pairs(Star.at(spark, dataset))


def frequent_product_sets(spark: SparkSession, dataset: str) -> DataFrame:
    """Return frequent itemsets of any size, treating each visit as a basket."""
    return products.frequent_sets(Star.at(spark, dataset))


def product_centrality(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return products.centrality(Star.at(spark, dataset))


def customer_rfm_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(Star.at(spark, dataset))


def cohort_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute monthly customer retention for each first-purchase month cohort."""
    return customers.compute_cohort_retention(Star.at(spark, dataset))


def similar_customer_pairs(spark: SparkSession, dataset: str) -> DataFrame:
    """Find pairs of customer members with the same postal code and an exact or fuzzy name match."""
    return identity.find_similar_pairs(Star.at(spark, dataset).dimension(CUSTOMER))


def customer_identity_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Group customer members that are transitively linked by shared source ids and emails."""
    return identity.build_identity_groups(Star.at(spark, dataset))


def customer_golden_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge likely duplicate customer members into one golden record per person."""
    return ResolvedCustomers(Star.at(spark, dataset)).golden_records()


def customer_golden_links(spark: SparkSession, dataset: str) -> DataFrame:
    """Map each customer member to its golden record."""
    return ResolvedCustomers(Star.at(spark, dataset)).links()


def match_returns_to_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Match each return to its original purchase and flag over-returned purchases."""
    return returns.match_returns(Star.at(spark, dataset))


def store_check_outliers(spark: SparkSession, dataset: str) -> DataFrame:
    """Find sales whose amount is an extreme outlier for their store."""
    return stores.find_amount_outliers(Star.at(spark, dataset))


def stratified_fact_sample(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of the facts that covers every store."""
    return stores.sample_facts_by_store(Star.at(spark, dataset))


def approx_dimension_sizes(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the cardinality each dimension would have after loading the records."""
    return estimates.estimate_dimension_sizes(read_records(spark, dataset))


def approx_distinct_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate distinct customers per store by month, by year and overall."""
    return estimates.estimate_distinct_customers(Star.at(spark, dataset))


def approx_check_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale amounts per store."""
    return estimates.estimate_amount_quantiles(Star.at(spark, dataset))


def approx_best_sellers(spark: SparkSession, dataset: str) -> DataFrame:
    """Find products with a large share of all orders and estimate their order counts."""
    return estimates.estimate_best_sellers(Star.at(spark, dataset))
