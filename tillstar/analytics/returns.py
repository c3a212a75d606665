"""Match returns to their original purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when

from tillstar.operators.joins import lookup_join
from tillstar.star.model import Star

_PURCHASE_KEYS = ("sale_customer_id", "sale_product_id")
_PURCHASE_DAY_KEYS = (*_PURCHASE_KEYS, "sale_date")


def match_returns(star: Star) -> DataFrame:
    """Match each return to the customer's latest purchase of the product on or before that date.

    ``over_returned`` flags purchases whose total returned quantity exceeds the quantity bought.
    The match columns are null if no purchase is found.

    Facts are aggregated to one row per customer, product and day before sorting, so the number of
    days bounds each window partition, even for hot keys like the walk-in account or a best seller.
    """
    quantity = col("sale_quantity").cast("long")
    sales = star.sales("sale_date")
    purchase = when(quantity > 0, struct("sale_date", "fact_sale_key", "sale_quantity"))
    purchase_window = Window.partitionBy(*_PURCHASE_KEYS).orderBy("sale_date")
    daily_returns = (
        sales.dropna(subset=_PURCHASE_DAY_KEYS)
        .groupBy(*_PURCHASE_DAY_KEYS)
        .agg(
            F.max(purchase).alias("purchase"),
            F.sum(when(quantity < 0, -quantity)).alias("returned"),
        )
        .withColumn("purchase", F.max("purchase").over(purchase_window))
        .dropna()
    )
    total_returned = F.sum("returned").over(
        Window.partitionBy(*_PURCHASE_KEYS, "purchase")
    )
    matches = daily_returns.select(
        *_PURCHASE_DAY_KEYS,
        col("purchase.fact_sale_key").alias("purchase_key"),
        datediff("sale_date", "purchase.sale_date").alias("days_since_purchase"),
        (total_returned > col("purchase.sale_quantity")).alias("over_returned"),
    )
    return lookup_join(
        sales.filter(quantity < 0),
        {_PURCHASE_DAY_KEYS: matches},
        spread_by="fact_sale_key",
    ).select(
        "fact_sale_key",
        col("sale_date").alias("return_date"),
        (-quantity).alias("returned_units"),
        *matches.columns[len(_PURCHASE_DAY_KEYS) :],
    )
