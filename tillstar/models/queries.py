"""Query entry points that run each model on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.models import (
    anomalies,
    categories,
    demand,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillstar.schema import PRODUCT
from tillstar.star.model import Star


def product_demand_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the effect of price and rating on units sold for each category."""
    return demand.fit_demand_by_category(Star.at(spark, dataset))


def customer_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(Star.at(spark, dataset))


def repeat_purchase_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each customer's repeat purchase probability and outcome for the last 180 days."""
    return repeat_purchase.repeat_purchase(Star.at(spark, dataset))


def monthly_revenue_forecast(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the last six months' forecast and actual revenue per store country and category."""
    return forecast.revenue_forecast(Star.at(spark, dataset))


def product_category_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each product's category from its name and description."""
    return categories.suggest_categories(Star.at(spark, dataset).dimension(PRODUCT))


def product_recommendations(spark: SparkSession, dataset: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last 180 days from training."""
    return recommendations.recommend(Star.at(spark, dataset))


def store_anomaly_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Flag days on which a store's sales appear missing, duplicated or otherwise anomalous."""
    return anomalies.store_alerts(Star.at(spark, dataset))
