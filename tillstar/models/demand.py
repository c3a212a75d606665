"""Demand model that regresses a product's units sold on its price and rating."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    ln,
    try_divide,
    var_pop,
    when,
)

from tillstar.functions.statistics import varies
from tillstar.marts.entities import aggregate_sales_by_entity
from tillstar.schema import PRODUCT
from tillstar.star.model import Star

MIN_PRODUCTS = 10

# Price and rating are treated as collinear when 1 - r^2 is within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_demand_by_category(star: Star) -> DataFrame:
    """Fit a least squares regression of ln(units) on ln(price) and rating for each category.

    ``price_effect`` is the price elasticity. With two predictors there is a closed-form solution
    from the covariances, so all categories are fitted in one aggregation. The estimates are null
    for a category with too few products or no unique solution.
    """
    products = aggregate_sales_by_entity(star, PRODUCT).filter(
        (col("total_units_sold") > 0)
        & (col("product_price") > 0)
        & col("product_rating").isNotNull()
    )
    log_units = ln("total_units_sold")
    log_price = ln("product_price")
    rating = col("product_rating")
    var_price = var_pop(log_price)
    var_rating = var_pop(rating)
    cov_price_rating = covar_pop(log_price, rating)
    cov_price_units = covar_pop(log_price, log_units)
    cov_rating_units = covar_pop(rating, log_units)

    determinant = var_price * var_rating - cov_price_rating * cov_price_rating
    price_effect = try_divide(
        cov_price_units * var_rating - cov_rating_units * cov_price_rating, determinant
    )
    rating_effect = try_divide(
        cov_rating_units * var_price - cov_price_units * cov_price_rating, determinant
    )
    explained_variance = (
        price_effect * cov_price_units + rating_effect * cov_rating_units
    )
    estimates = {
        "intercept": avg(log_units)
        - price_effect * avg(log_price)
        - rating_effect * avg(rating),
        "price_effect": price_effect,
        "rating_effect": rating_effect,
        "r_squared": when(
            varies(log_units), try_divide(explained_variance, var_pop(log_units))
        ),
    }
    product_count = count(lit(1))
    is_full_rank = determinant > _COLLINEARITY_TOLERANCE * var_price * var_rating
    is_solvable = (
        (product_count >= MIN_PRODUCTS)
        & varies(log_price)
        & varies(rating)
        & is_full_rank
    )
    return products.groupBy("product_category").agg(
        product_count.alias("product_count"),
        *(
            when(is_solvable, estimate).alias(name)
            for name, estimate in estimates.items()
        ),
    )
