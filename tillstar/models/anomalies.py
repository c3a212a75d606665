"""Detect anomalies in daily store sales, most often caused by faulty exports.

A day's expected orders are the store's baseline multiplied by day-of-week, month and year factors.
The factors are estimated chain-wide, then adjusted per store to the extent its order volume
supports. The model is fitted twice, excluding the first pass's outliers from the second, so that
a long outage is not mistaken for seasonality.

Facts are aggregated to one row per store and day, so the calendar bounds downstream group sizes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    sequence,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstar.functions.money import exact_sum, coalesce_zero, to_amount
from tillstar.operators.joins import lookup_join
from tillstar.operators.staging import stage_and_observe
from tillstar.schema import MEASURES
from tillstar.star.model import Star

# In standard deviations. Random variation causes a few false positives per million days.
ALERT_THRESHOLD = 4.5
# Prior strength: at this order count, the store and chain-wide factors have equal weight.
PRIOR_ORDERS = 200
# A day is flagged as a duplicate export when nearly every line item appears twice and there are
# at least MIN_DUPLICATE_LINES duplicates.
DUPLICATE_RATIO_THRESHOLD = 0.45
MIN_DUPLICATE_LINES = 3
# A store with no data for longer than this has either closed or is missing its exports.
INACTIVE_AFTER_DAYS = 28

SEASONAL_COLUMNS = ("dayofweek", "month", "year")


def _daily_sales_and_calendar(star: Star) -> tuple[DataFrame, DataFrame]:
    """Return daily totals for each store's days with sales, and a gap-free calendar per store.

    The calendar runs from the store's first sale to the latest sale of any store. ``level`` is
    the store's mean daily order count, or null once the store is inactive (``is_silent``).
    """
    dedup_cols = [
        "sale_customer_id",
        "customer_key",
        "seller_key",
        "product_key",
        *MEASURES,
    ]
    daily_sales, metrics = stage_and_observe(
        star.dated_sales()
        .groupBy("store_key", "sale_date")
        .agg(
            count(lit(1)).alias("order_count"),
            (count(lit(1)) - count_distinct(xxhash64(*dedup_cols))).alias(
                "repeated_orders"
            ),
            to_amount(exact_sum("sale_total_price")).alias("revenue"),
        ),
        today=F.max("sale_date"),
    )
    first_sale = F.min("sale_date")
    last_sale = F.max("sale_date")
    as_of_date = lit(metrics["today"]).cast("date")
    calendar = daily_sales.groupBy("store_key").agg(
        explode(sequence(first_sale, as_of_date)).alias("sale_date"),
        (
            F.sum("order_count")
            / (datediff(last_sale, first_sale) + INACTIVE_AFTER_DAYS)
        ).alias("level"),
        when(datediff(as_of_date, last_sale) > INACTIVE_AFTER_DAYS, last_sale).alias(
            "fell_silent"
        ),
    )
    is_inactive = col("sale_date") > coalesce("fell_silent", as_of_date)
    activity_cols = {
        "is_silent": is_inactive,
        "level": when(~is_inactive, col("level")),
    }
    return daily_sales, calendar.withColumns(activity_cols).drop("fell_silent")


def _flag_outages(chain_daily: DataFrame, alert_score: float) -> DataFrame:
    """Flag runs of days with no sales chain-wide when the gap is statistically significant."""
    expected = col("open_level") * col("pattern")
    global_window = Window.partitionBy()
    squared_error = F.sum((col("orders") - expected) ** 2).over(global_window)
    dispersion = greatest(
        squared_error / (F.sum(expected).over(global_window) + 1), lit(1.0)
    )
    missing_orders = F.sum(when(isnull("orders"), expected)).over(
        Window.partitionBy("run")
    )
    with_run_ids = chain_daily.withColumn(
        "run", count("orders").over(global_window.orderBy("sale_date"))
    )
    return with_run_ids.withColumn(
        "is_outage",
        isnull("orders")
        & (2 * coalesce_zero(missing_orders) / dispersion >= alert_score**2),
    )


def _estimate_chain_seasonality(
    daily_sales: DataFrame, calendar: DataFrame, alert_score: float
) -> DataFrame:
    """Return one row per day with its ``SEASONAL_COLUMNS``, the chain-wide seasonal multiplier
    (``pattern``) and an ``is_outage`` flag."""
    chain_orders = daily_sales.groupBy("sale_date").agg(
        F.sum("order_count").alias("orders")
    )
    chain_daily = (
        calendar.groupBy("sale_date")
        .agg(F.sum("level").alias("open_level"))
        .join(chain_orders, "sale_date", "left")
        .withColumns(
            {
                season_col: expr(f"{season_col}(sale_date)")
                for season_col in SEASONAL_COLUMNS
            }
        )
        .withColumn("pattern", lit(1.0))
    )
    # Exclude weeks with no sales as outages. A weekday when all stores close counts as seasonality.
    week_window = Window.partitionBy(trunc("sale_date", "week"))
    has_sales = F.sum("orders").over(week_window) > 0
    chain_daily = chain_daily.withColumn("level", when(has_sales, col("open_level")))
    for season_col in SEASONAL_COLUMNS:
        observed, expected = (
            coalesce_zero(F.sum(value).over(Window.partitionBy(season_col))) + 1
            for value in (col("orders"), col("level") * col("pattern"))
        )
        chain_daily = chain_daily.withColumn(
            "pattern", col("pattern") * observed / expected
        )
    return _flag_outages(chain_daily, alert_score).select(
        "sale_date", *SEASONAL_COLUMNS, "pattern", "is_outage"
    )


def _fit_expected_orders(
    daily: dict[str, np.ndarray], fit_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one store on the days in ``fit_mask`` and return daily expected orders and scores."""
    orders = daily["order_count"]
    seasonality = daily["pattern"]
    expected = (
        seasonality * (orders[fit_mask].sum() + 1) / (seasonality[fit_mask].sum() + 1)
    )
    for season_ids in (daily[name] for name in SEASONAL_COLUMNS):
        observed_totals = np.bincount(season_ids, orders * fit_mask) + PRIOR_ORDERS
        expected_totals = np.bincount(season_ids, expected * fit_mask) + PRIOR_ORDERS
        expected = expected * (observed_totals / expected_totals)[season_ids]
    # Each visit produces several line items, so counts are overdispersed relative to Poisson.
    squared_error = ((orders - expected) ** 2)[fit_mask].sum()
    dispersion = max(squared_error / (expected[fit_mask].sum() + 1), 1.0)
    # One zero-order day is weak evidence in a small store, so score consecutive ones together.
    run_ids = np.cumsum(
        (orders > 0) | np.diff(daily["is_outage"] & ~daily["is_silent"], prepend=False)
    )
    missing_orders = np.bincount(run_ids, expected * (orders == 0))[run_ids]
    log_likelihood_ratio = orders * np.log(np.maximum(orders, 1) / expected) - (
        orders - expected
    )
    deviance = 2 * np.abs(np.where(orders == 0, missing_orders, log_likelihood_ratio))
    return expected, np.sign(orders - expected) * np.sqrt(deviance / dispersion)


def _detect_anomalous_days(store_table: pa.Table, alert_score: float) -> pa.Table:
    store_table = store_table.sort_by("sale_date")
    daily = {name: store_table[name].to_numpy() for name in store_table.column_names}
    orders = daily["order_count"]
    duplicates = daily["repeated_orders"]
    fault_masks = {
        "outage": daily["is_outage"],
        "doubled": (duplicates >= MIN_DUPLICATE_LINES)
        & (duplicates >= DUPLICATE_RATIO_THRESHOLD * orders),
    }
    is_faulty = np.any(list(fault_masks.values()), axis=0)
    _, score = _fit_expected_orders(daily, ~is_faulty)
    expected, score = _fit_expected_orders(
        daily, ~is_faulty & (np.abs(score) < alert_score)
    )
    is_outlier = np.abs(score) >= alert_score
    alert_masks = {"silent": is_outlier & daily["is_silent"], **fault_masks}
    alert_masks |= {"spike": score > 0, "missing": orders == 0}
    alert_type = np.select(list(alert_masks.values()), list(alert_masks), "drop")
    for name, values in {
        "alert": alert_type,
        "expected": expected,
        "score": score,
    }.items():
        store_table = store_table.append_column(name, pa.array(values))
    return store_table.filter(is_faulty | is_outlier)


def store_alerts(star: Star, alert_score: float = ALERT_THRESHOLD) -> DataFrame:
    """Return each store's anomalous days, with a deviation ``score`` and an ``alert`` type:

    * 'outage': no store recorded any sales;
    * 'silent': the store's sales stopped over four weeks ago and the gap is statistically
      significant;
    * 'doubled': the day's line items are duplicated;
    * 'missing' (no sales), 'drop' or 'spike'.

    A gap only becomes significant once about ten visits (roughly 25 orders) are missing, so a
    single missing export goes undetected in stores with lower daily volume.
    """
    daily_sales, calendar = _daily_sales_and_calendar(star)
    seasonality = _estimate_chain_seasonality(daily_sales, calendar, alert_score)
    seasonal_calendar = lookup_join(
        calendar, {"sale_date": seasonality}, spread_by="store_key"
    )
    store_daily = seasonal_calendar.join(
        daily_sales, ["store_key", "sale_date"], "left"
    ).fillna(0)
    alert_fields = StructType.fromDDL("alert string, expected double, score double")
    alerts = store_daily.groupBy("store_key").applyInArrow(
        lambda table: _detect_anomalous_days(table, alert_score),
        StructType([*store_daily.schema.toNullable(), *alert_fields]),
    )
    store_cols = ("store_name", "store_city", "store_country")
    return star.describe(alerts, *store_cols).select(
        "store_key",
        *store_cols,
        "sale_date",
        "alert",
        "order_count",
        F.round("expected", 2).alias("expected_orders"),
        "repeated_orders",
        "revenue",
        F.round("score", 2).alias("score"),
    )
