"""Top-down forecast of monthly revenue per store country and product category.

Most individual series are too sparse to estimate seasonality, but the chain-wide total is not.
The total is therefore forecast first, then allocated to each series by its recent revenue share.
"""

from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    make_date,
    sequence,
    try_divide,
    when,
)

from tillstar.functions.dates import month_index
from tillstar.functions.money import coalesce_zero, to_amount
from tillstar.marts.totals import aggregate_sales_by_category
from tillstar.operators.joins import left_join
from tillstar.operators.staging import stage
from tillstar.star.model import Star

SERIES_KEYS = ("store_country", "product_category")

# Half-life, in months, of the exponential weights used to compute a series' revenue share.
SHARE_HALF_LIFE = 18
# Orders in a month of the year at which series and chain-wide seasonality get equal weight.
SEASONAL_PRIOR_ORDERS = 1000
# Number of prior years used to forecast a month, and the bounds on year-over-year growth.
LOOKBACK_YEARS = 3
GROWTH_LIMITS = (0.5, 2.0)


def forecast_total(history: Mapping[int, float], month: int) -> float:
    """Forecast a month's total from the same month in prior years, adjusted for yearly growth.

    Months are consecutive indices. Those without revenue, such as during a closure, are excluded.
    """
    revenue = {m: total for m, total in history.items() if total > 0}
    comparable_months = [
        m for m in revenue if m - 12 in revenue and month - m <= 12 * LOOKBACK_YEARS
    ]
    prior_year_total = sum(revenue[m - 12] for m in comparable_months)
    growth = (
        sum(revenue[m] for m in comparable_months) / prior_year_total
        if comparable_months
        else 1
    )
    growth = min(max(growth, GROWTH_LIMITS[0]), GROWTH_LIMITS[1])
    projections = [
        revenue[month - 12 * years] * growth**years
        for years in range(1, LOOKBACK_YEARS + 1)
        if month - 12 * years in revenue
    ]
    return fmean(projections or [revenue[m] for m in sorted(revenue)[-12:]] or [0.0])


def _safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(default))


def revenue_forecast(star: Star, test_months: int = 6) -> DataFrame:
    """Backtest the last ``test_months``: return each series' actual ``revenue`` and a ``forecast``
    based only on the months before the test period."""
    sales = star.dated_sales("store_country").withColumn(
        "month", month_index("sale_date")
    )
    actuals = stage(
        aggregate_sales_by_category(star, sales, "store_country", "month").select(
            *SERIES_KEYS,
            "month",
            to_amount(coalesce_zero("amount")).alias("revenue"),
            "order_count",
        )
    )
    # Safe to collect: there is only one row per calendar month.
    monthly_totals = dict(actuals.groupBy("month").agg(F.sum("revenue")).collect())
    first_month = min(monthly_totals, default=0)
    last_month = max(monthly_totals, default=0)
    test_start = last_month - test_months + 1
    history = {
        month: total for month, total in monthly_totals.items() if month < test_start
    }
    chain_totals = [
        (
            max(history.get(month, 0.0), 0.0)
            if month < test_start
            else forecast_total(history, month)
        )
        for month in range(first_month, last_month + 1)
    ]

    month = col("month")
    is_history = col("month") < test_start
    calendar = (
        actuals.filter(is_history)
        .groupBy(*SERIES_KEYS)
        .agg(explode(sequence(F.min(month), lit(last_month))).alias("month"))
    )
    monthly_series = left_join(
        calendar, actuals, [*SERIES_KEYS, "month"], match_nulls=True
    ).withColumns(
        {
            "revenue": coalesce_zero("revenue"),
            "chain": get(lit(chain_totals), month - first_month),
        }
    )

    def sum_history(value: Column, *extra_keys: Column) -> Column:
        return F.sum(when(is_history, value)).over(
            Window.partitionBy(*SERIES_KEYS, *extra_keys)
        )

    revenue = col("revenue")
    total = col("chain")
    month_of_year = month % 12
    weight = F.pow(0.5, (test_start - month) / SHARE_HALF_LIFE)
    share = _safe_divide(
        sum_history(weight * revenue), sum_history(weight * total), 0.0
    )
    baseline = sum_history(total, month_of_year) * _safe_divide(
        sum_history(revenue), sum_history(total), 0.0
    )
    orders = coalesce_zero(sum_history(col("order_count"), month_of_year))
    seasonal_factor = 1 + (
        _safe_divide(sum_history(revenue, month_of_year), baseline, 1.0) - 1
    ) * orders / (orders + SEASONAL_PRIOR_ORDERS)
    return (
        monthly_series.withColumn(
            "forecast", greatest(total * share * seasonal_factor, lit(0.0))
        )
        .filter(~is_history)
        .select(
            *SERIES_KEYS,
            make_date(floor(month / 12), month_of_year + 1, lit(1)).alias(
                "month_start"
            ),
            "revenue",
            F.round("forecast", 2).alias("forecast"),
        )
    )
