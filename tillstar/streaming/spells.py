"""Streaming sessionization of customer purchases.

Spark's session windows either require a watermark or emit all sessions in every micro-batch.
Instead, each micro-batch merges its daily totals with the stored sessions of only the customers
in that batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff

from tillstar.functions.money import to_amount
from tillstar.marts.totals import aggregate_sales
from tillstar.operators.sizing import broadcast_if_small
from tillstar.operators.staging import stage
from tillstar.schema import MEASURES, REPORT_LAYER
from tillstar.sources.warehouse import KeyedTable
from tillstar.star.records import type_records
from tillstar.streaming.job import StreamJob


def merge_sessions(sessions: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``max_gap_days`` apart."""
    window = Window.partitionBy("sale_customer_id").orderBy("first_date", "last_date")
    max_prev_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "breaks", datediff("first_date", max_prev_end) > max_gap_days
        )
        .withColumn("spell", count_if("breaks").over(window))
        .groupBy("sale_customer_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("order_count").alias("order_count"),
            F.sum("amount").alias("amount"),
        )
        .drop("spell")
    )


class CustomerSpells(StreamJob):
    """Maintains sessions of purchases at most 30 days apart. A late sale may merge two sessions."""

    name = "customer_spells"
    longest_gap_days = 30

    @property
    def table(self) -> KeyedTable:
        return self.warehouse.keyed_table(REPORT_LAYER, self.name, ["sale_customer_id"])

    def transform(self, source: DataFrame) -> DataFrame:
        key_cols = ["sale_customer_id", "sale_date"]
        return type_records(source.select(*key_cols, *MEASURES)).dropna(subset=key_cols)

    def store(self, batch: DataFrame, label: str) -> None:
        # Pre-aggregate by customer and day to bound the window size for high-volume customers.
        sessions = aggregate_sales(batch, "sale_customer_id", "sale_date").select(
            "sale_customer_id",
            col("sale_date").alias("first_date"),
            col("sale_date").alias("last_date"),
            "order_count",
            "amount",
        )
        if self.table.exists():
            incoming = stage(sessions)
            customer_ids = broadcast_if_small(incoming.select("sale_customer_id"))
            existing = self.table.read().join(
                customer_ids, "sale_customer_id", "left_semi"
            )
            sessions = existing.unionByName(incoming)
        self.table.upsert(merge_sessions(sessions, self.longest_gap_days), label)

    def read(self) -> DataFrame:
        return (
            self.table.read().withColumn("revenue", to_amount("amount")).drop("amount")
        )
