"""Customer behavior over time, keyed by ``sale_customer_id`` and based on dated sales only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, floor, lit, posexplode

from tillstar.functions.dates import month_index, month_start
from tillstar.functions.money import coalesce_zero, to_amount
from tillstar.marts.totals import aggregate_sales
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import with_running_totals
from tillstar.operators.staging import stage_and_observe
from tillstar.star.model import Star

ACTIVITY_MEASURES = ("recency_days", "purchase_days", "revenue")


def get_sales_with_customer_id(star: Star) -> DataFrame:
    """Return dated sales with a non-null ``sale_customer_id``."""
    return star.dated_sales().dropna(subset="sale_customer_id")


def compute_customer_activity(star: Star) -> tuple[DataFrame, int]:
    """Return per-customer ``recency_days``, ``purchase_days`` and ``revenue``, and the row count.

    Recency is relative to the latest sale included, so results don't depend on the run date.
    """
    customers, metrics = stage_and_observe(
        aggregate_sales(
            get_sales_with_customer_id(star), "sale_customer_id", "sale_date"
        )
        .groupBy("sale_customer_id")
        .agg(
            F.max("sale_date").alias("last_date"),
            count(lit(1)).alias("purchase_days"),
            to_amount(coalesce_zero(F.sum("amount"))).alias("revenue"),
        ),
        today=F.max("last_date"),
        count=count(lit(1)),
    )
    recency = datediff(lit(metrics["today"]), "last_date").alias("recency_days")
    return (
        customers.select("sale_customer_id", recency, "purchase_days", "revenue"),
        metrics["count"],
    )


def compute_rfm_scores(star: Star) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quintile scores from 1 to 5, based on the
    share of customers who rank strictly lower. Ties get the same score.

    Only distinct values are sorted, in a single pass for all three measures.
    """
    customers, customer_count = compute_customer_activity(star)
    measures = {
        "recency": -col("recency_days"),
        "frequency": col("purchase_days"),
        "monetary": col("revenue"),
    }
    rfm = customers.withColumns(
        {name: expr.cast("double") for name, expr in measures.items()}
    )
    values = rfm.select(posexplode(array(*measures)).alias("measure", "merit"))
    cumulative_counts = with_running_totals(
        values.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        through=col("count"),
    )
    # Every measure covers all customers, so each earlier one offsets the running total equally.
    lower_count = (
        col("through") - col("count") - col("measure").cast("long") * customer_count
    )
    scores = cumulative_counts.withColumn(
        "score", (floor(5 * lower_count / customer_count) + 1).cast("int")
    )
    score_lookups = {
        name: scores.filter(col("measure") == measure_index).select(
            col("merit").alias(name), col("score").alias(f"{name}_score")
        )
        for measure_index, name in enumerate(measures)
    }
    return lookup_join(rfm, score_lookups, spread_by="sale_customer_id").drop(*measures)


def compute_cohort_retention(star: Star) -> DataFrame:
    """Compute retention and revenue by cohort (month of first purchase) and months elapsed."""
    sales = get_sales_with_customer_id(star).withColumn(
        "month", month_start("sale_date")
    )
    # Window partitions stay small: one row per month for each customer here, and each cohort below.
    customer_months = aggregate_sales(sales, "sale_customer_id", "month").withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("sale_customer_id"))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    active_count = count(lit(1))
    cohort_size = F.max(active_count).over(Window.partitionBy("cohort_month"))
    return customer_months.groupBy("cohort_month", months_since).agg(
        active_count.alias("active_customers"),
        cohort_size.alias("cohort_size"),
        (active_count / cohort_size).alias("retention"),
        to_amount(F.sum("amount")).alias("revenue"),
    )
