"""Multidimensional and time series revenue reports."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    explode,
    lag,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
    year,
)

from tillstar.functions.dates import month_start
from tillstar.functions.money import (
    to_decimal,
    exact_sum,
    from_cents,
    coalesce_zero,
    to_amount,
    to_cents,
)
from tillstar.marts.totals import aggregate_sales_by_category, roll_up, aggregate_sales
from tillstar.operators.joins import left_join
from tillstar.operators.ranking import top_rows_per_group
from tillstar.operators.staging import stage_and_observe
from tillstar.star.model import Star

# Each dimension's bit in the ``rolled_up`` grouping ID, set when that dimension is rolled up.
# This distinguishes subtotal nulls from nulls in the data.
CUBE_DIMENSIONS = {"year_number": 4, "store_country": 2, "product_category": 1}
# Each task in the distinct customer count holds up to eight copies of every input row in memory.
_FACTS_PER_TASK = 250_000


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per grouping set of the cube, setting rolled-up dimensions to null."""
    expanded = df.withColumn(
        "rolled_up", explode(lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
    )
    return expanded.withColumns(
        {
            dimension: when(col("rolled_up").bitwiseAND(bit) == 0, col(dimension))
            for dimension, bit in CUBE_DIMENSIONS.items()
        }
    )


def revenue_cube(star: Star) -> DataFrame:
    """Build a cube of orders, distinct customers and revenue by year, store country and category.

    For the distinct count, ``DataFrame.cube`` would shuffle all eight copies of every row. To
    avoid that, rows are deduplicated to one per customer and cell, repartitioned by customer and
    only then expanded. Adaptive query execution would size those partitions by their small
    input, so the partition count is derived from the fact row count instead.
    """
    default_parallelism = star.spark.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism, math.ceil(star.facts.count() / _FACTS_PER_TASK)
    )
    group_cols = ("rolled_up", *CUBE_DIMENSIONS)
    sales = star.sales("sale_date", "store_country").withColumn(
        "year_number", year("sale_date")
    )
    base_totals = aggregate_sales_by_category(
        star, sales, "year_number", "store_country"
    )
    totals = roll_up(_expand_grouping_sets(base_totals), *group_cols)
    by_customer = (
        star.describe(sales, "product_category", spread_by="fact_sale_key")
        .select("customer_key", *CUBE_DIMENSIONS)
        .distinct()
        .repartition(num_partitions, "customer_key")
    )
    customer_counts = (
        _expand_grouping_sets(by_customer).distinct().groupBy(*group_cols).count()
    )
    return left_join(totals, customer_counts, group_cols, match_nulls=True).select(
        *group_cols,
        "order_count",
        col("count").alias("customer_count"),
        to_amount("amount").alias("revenue"),
    )


def rank_best_sellers(
    totals: DataFrame, group_cols: list[str], product_col: str, top_n: int
) -> DataFrame:
    """Return each group's top products by units, then revenue, from ``aggregate_sales`` output."""
    sort_order = [
        desc_nulls_last("total_units_sold"),
        desc_nulls_last("cents"),
        product_col,
    ]
    rounded_totals = totals.withColumn("cents", to_cents("amount"))
    return top_rows_per_group(
        rounded_totals, group_cols, sort_order, top_n, "sales_rank"
    ).select(
        *group_cols,
        "sales_rank",
        product_col,
        "total_units_sold",
        from_cents("cents").alias("revenue"),
    )


def top_products_by_country_month(star: Star, top_n: int = 10) -> DataFrame:
    """Return the best-selling products per store country and month."""
    group_cols = ["store_country", "month_start"]
    sales = star.sales("sale_date", "store_country")
    sales_with_month = sales.withColumn("month_start", month_start("sale_date"))
    totals = aggregate_sales(sales_with_month, *group_cols, "product_key")
    top_products = rank_best_sellers(totals, group_cols, "product_key", top_n)
    return star.describe(top_products, "product_name").select(
        *group_cols,
        "sales_rank",
        "product_key",
        "product_name",
        "total_units_sold",
        "revenue",
    )


def category_month_growth(star: Star) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category.

    Unlike in the time report, months without sales are filled with 0, so lags always line up with
    calendar months. Growth is null when the prior revenue is zero or missing.
    """
    join_keys = ("product_category", "month_start")
    sales = star.dated_sales().withColumn("month_start", month_start("sale_date"))
    totals, month_bounds = stage_and_observe(
        aggregate_sales_by_category(star, sales, "month_start").withColumn(
            "cents", to_cents("amount")
        ),
        first=F.min("month_start"),
        last=F.max("month_start"),
    )
    first_month, last_month = (
        lit(month_bounds[bound]).cast("date") for bound in ("first", "last")
    )
    months = explode(sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    calendar = (
        totals.select("product_category").distinct().withColumn("month_start", months)
    )
    category_window = Window.partitionBy("product_category").orderBy("month_start")
    revenue = coalesce_zero("cents")

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = lag(revenue, lag_months).over(category_window)
        return try_divide(
            (revenue - prior_revenue).cast("double"), prior_revenue.cast("double")
        )

    return left_join(calendar, totals, join_keys, match_nulls=True).select(
        *join_keys,
        from_cents(revenue).alias("revenue"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def product_rolling_revenue(star: Star) -> DataFrame:
    """Compute daily revenue per source product, with 7-day, 28-day and year-to-date totals.

    The windows run over daily totals, so even a high-volume product has at most one row per day.
    """
    sales = star.dated_sales().dropna(subset="sale_product_id")
    daily_totals = aggregate_sales(sales, "sale_product_id", "sale_date").withColumns(
        {"cents": coalesce_zero(to_cents("amount")), "day": unix_date("sale_date")}
    )
    product_window = Window.partitionBy("sale_product_id").orderBy("day")
    ytd_window = Window.partitionBy("sale_product_id", year("sale_date")).orderBy("day")
    return daily_totals.select(
        "sale_product_id",
        "sale_date",
        from_cents("cents").alias("revenue"),
        from_cents(F.sum("cents").over(product_window.rangeBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        from_cents(F.sum("cents").over(product_window.rangeBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        from_cents(F.sum("cents").over(ytd_window)).alias("revenue_ytd"),
    )


def revenue_bridge(star: Star) -> DataFrame:
    """Break down monthly ``revenue`` as ``list_value`` minus ``discounts`` minus ``returns``.

    Line items with a negative quantity are returns. Those missing a quantity or list price are
    valued at the amount paid. ``discounts`` is the residual, so rounded totals reconcile exactly.
    """
    paid_amount = col("sale_total_price")
    is_return = coalesce_zero("sale_quantity") < 0
    list_value = coalesce(
        to_decimal("product_price") * col("sale_quantity"),
        to_decimal("sale_total_price"),
    )
    sales = star.sales("sale_date", "product_price").filter(paid_amount.isNotNull())
    agg_exprs = {
        "list_value": F.sum(when(~is_return, list_value)),
        "returns": -exact_sum("refunded"),
        "revenue": exact_sum("sale_total_price"),
    }
    monthly_totals = (
        sales.withColumn("refunded", when(is_return, paid_amount))
        .groupBy(month_start("sale_date").alias("month_start"))
        .agg(
            *(
                coalesce_zero(to_cents(expr)).alias(name)
                for name, expr in agg_exprs.items()
            )
        )
        .withColumn("discounts", col("list_value") - col("returns") - col("revenue"))
    )
    amount_cols = ("list_value", "discounts", "returns", "revenue")
    return monthly_totals.select(
        "month_start", *(from_cents(name).alias(name) for name in amount_cols)
    )
