"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillstar.analytics.customers import ACTIVITY_MEASURES, compute_customer_activity
from tillstar.functions.statistics import varies
from tillstar.models.clustering import assign_clusters
from tillstar.star.model import Star


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add the ``point`` feature vector: the activity measures, log-transformed so that high
    spenders don't dominate, then standardized to mean 0 and variance 1."""
    log_features = [log1p(greatest(name, lit(0))) for name in ACTIVITY_MEASURES]
    moments = customers.agg(
        *(struct(avg(col), when(varies(col), stddev_pop(col))) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    return customers.withColumn("point", array_to_vector(array(*scaled_features)))


def customer_segments(star: Star, segments: int = 5) -> DataFrame:
    """Return each customer's activity and ``segment``, numbered from 0 by ascending spend."""
    customers, _ = compute_customer_activity(star)
    features_df = _with_scaled_features(customers)
    return assign_clusters(
        features_df, "point", "segment", segments, steps=50, starts=3
    ).drop("point")
