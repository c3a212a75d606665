"""Predict which customers will make a repeat purchase."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    sqrt,
    unix_date,
    when,
)

from tillstar.analytics.customers import get_sales_with_customer_id
from tillstar.operators.staging import stage_and_observe
from tillstar.star.model import Star

_YEAR_DAYS = 365
_RECENT_DAYS = (90, 180, _YEAR_DAYS)


def _build_customer_snapshots(
    visit_days: DataFrame, cutoffs: list[int], horizon_days: int
) -> DataFrame:
    """Build each customer's point-in-time features and ``bought_again`` label per ``cutoff``."""
    age_days = col("cutoff") - col("day")
    past_visit_age = when(age_days >= 0, age_days)
    return (
        visit_days.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("sale_customer_id", "cutoff")
        .agg(
            F.min(past_visit_age).alias("recency_days"),
            F.max(past_visit_age).alias("tenure"),
            count(past_visit_age).alias("visits"),
            *(
                count_if(past_visit_age < days).alias(f"visits_{days}")
                for days in _RECENT_DAYS
            ),
            bool_or(age_days.between(-horizon_days, -1)).alias("bought_again"),
        )
        .filter(col("visits") > 0)
    )


def _feature_columns() -> list[Column]:
    recency = col("recency_days")
    tenure = col("tenure")
    visits = col("visits")
    # Expected number of visits since the last one, at the customer's historical visit rate.
    expected_visits = recency * visits / (tenure - recency + _RECENT_DAYS[0])
    raw_features = [
        recency,
        tenure,
        visits,
        expected_visits,
        *(f"visits_{days}" for days in _RECENT_DAYS),
    ]
    return [*map(log1p, raw_features), sqrt(recency)]


def _fit_probability_expression(snapshots: DataFrame) -> Column:
    """Fit a logistic regression, and return it as an expression that Spark can compile."""
    features = _feature_columns()
    train_df = snapshots.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def repeat_purchase(star: Star, horizon_days: int = 180) -> DataFrame:
    """Backtest the last ``horizon_days``: return each customer's purchase ``probability``,
    predicted from earlier data only, and the actual outcome.

    The model is trained on two earlier snapshots whose labels were known at the cutoff: the latest
    such snapshot, and one from a year earlier, whose label window covers the same season.
    """
    sales = get_sales_with_customer_id(star).select(
        "sale_customer_id", unix_date("sale_date").alias("day")
    )
    visit_days, metrics = stage_and_observe(sales.distinct(), last=F.max("day"))
    cutoff = (metrics["last"] or 0) - horizon_days
    cutoffs = sorted(
        {cutoff, cutoff - horizon_days, cutoff - max(horizon_days, _YEAR_DAYS)}
    )
    is_train = col("cutoff") < cutoff
    snapshots, train_counts = stage_and_observe(
        _build_customer_snapshots(visit_days, cutoffs, horizon_days),
        cases=count_if(is_train),
        returned=count_if(is_train & col("bought_again")),
    )
    if 0 < train_counts["returned"] < train_counts["cases"]:
        probability = _fit_probability_expression(snapshots.filter(is_train))
    else:
        # With fewer than two label classes, fall back to the Laplace-smoothed base rate.
        probability = lit((train_counts["returned"] + 1) / (train_counts["cases"] + 2))
    return snapshots.filter(~is_train).select(
        "sale_customer_id",
        "recency_days",
        "bought_again",
        probability.alias("probability"),
    )
