"""Per-store outlier detection and sampling of sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillstar.functions.money import to_micros
from tillstar.operators.joins import lookup_join
from tillstar.operators.order_statistics import quartiles, stratified_sample
from tillstar.schema import MEASURES
from tillstar.star.model import Star

# Tukey's fence multiplier for extreme ("far out") outliers.
IQR_MULTIPLIER = 3


def find_amount_outliers(star: Star) -> DataFrame:
    """Return sales whose amount falls outside the Tukey fences for their store."""
    sales = star.facts.select("fact_sale_key", "store_key", "sale_total_price")
    margin = IQR_MULTIPLIER * (to_micros("q3") - to_micros("q1"))
    fences = quartiles(sales, "store_key", "sale_total_price").withColumns(
        {"low": to_micros("q1") - margin, "high": to_micros("q3") + margin}
    )
    amount = to_micros("sale_total_price")
    outlier_side = when(amount > col("high"), "high").when(amount < col("low"), "low")
    return (
        lookup_join(sales, {"store_key": fences}, spread_by="fact_sale_key")
        .select(*sales.columns, "q1", "q3", outlier_side.alias("side"))
        .dropna(subset="side")
    )


def sample_facts_by_store(star: Star, one_in: int = 100) -> DataFrame:
    """Return a deterministic, weighted sample of the facts, stratified to cover every store."""
    sales = star.facts.select("fact_sale_key", "store_key", *MEASURES)
    return stratified_sample(sales, "store_key", "fact_sale_key", one_in)
