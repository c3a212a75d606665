"""Streaming reports. Spark keeps the aggregation state and each micro-batch writes the changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, isnull, lit

from tillstar.audits.feed import arrival_delay_days
from tillstar.functions.dates import month_start, utc_hour
from tillstar.functions.money import exact_sum, to_amount
from tillstar.marts.months import record_month_totals, time_report
from tillstar.marts.totals import aggregate_sales
from tillstar.marts.trends import rank_best_sellers
from tillstar.operators.joins import left_join
from tillstar.operators.staging import stage_and_observe
from tillstar.schema import REPORT_LAYER, STORE
from tillstar.sources.warehouse import KeyedTable, Table, Warehouse
from tillstar.star.records import has_unreadable_field, type_records
from tillstar.streaming.job import StreamJob


class LiveTimeReport(StreamJob):
    """Maintains the time report over all records received so far.

    A late sale affects its month, its year and the period-over-period comparisons. The report has
    only one row per month, so it is fully overwritten after each micro-batch.
    """

    name = "live_time_sales"
    output_mode = "complete"

    @property
    def table(self) -> Table:
        return self.warehouse.table(REPORT_LAYER, self.name)

    def transform(self, source: DataFrame) -> DataFrame:
        return record_month_totals(source)

    def store(self, batch: DataFrame, label: str) -> None:
        self.table.replace(
            time_report(batch).sortWithinPartitions("month_start"), label
        )


class LiveTopProducts(StreamJob):
    """Maintains the ten best-selling source products per month.

    Returns can drop a product from the top ten and promote any other, so totals are stored for all
    products. Each micro-batch re-ranks only the affected months.
    """

    name = "live_top_products"
    output_mode = "update"
    length = 10

    @property
    def table(self) -> KeyedTable:
        return self.warehouse.keyed_table(REPORT_LAYER, self.name, ["month_start"])

    @property
    def totals(self) -> KeyedTable:
        key_cols = ["month_start", "sale_product_id"]
        return self.warehouse.keyed_table(REPORT_LAYER, "live_product_totals", key_cols)

    def transform(self, source: DataFrame) -> DataFrame:
        sales = type_records(source).dropna(subset=["sale_date", "sale_product_id"])
        return aggregate_sales(
            sales, month_start("sale_date").alias("month_start"), "sale_product_id"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        updates, metrics = stage_and_observe(batch, months=collect_set("month_start"))
        self.totals.upsert(updates, label)
        month_totals = self.totals.read().filter(
            col("month_start").isin(metrics["months"])
        )
        top_products = rank_best_sellers(
            month_totals, ["month_start"], "sale_product_id", self.length
        )
        self.table.upsert(top_products, label)


class LiveStoreRevenue(StreamJob):
    """Maintains daily revenue per store; sales not matching the store dimension get a null key."""

    name = "live_store_revenue"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, stores: DataFrame):
        super().__init__(warehouse)
        self.stores = stores

    @property
    def table(self) -> KeyedTable:
        return self.warehouse.keyed_table(
            REPORT_LAYER, self.name, ["store_key", "sale_date"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        lookup = self.stores.groupBy(*STORE.attributes).agg(
            F.min("store_key").alias("store_key")
        )
        return (
            left_join(type_records(source), lookup, STORE.attributes, match_nulls=True)
            .groupBy("store_key", "sale_date")
            .agg(
                count(lit(1)).alias("order_count"),
                to_amount(exact_sum("sale_total_price")).alias("revenue"),
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch, label)


class FeedHealth(StreamJob):
    """Maintains record counts per UTC arrival hour: total, unparseable, undated, and
    more than a day late."""

    name = "feed_health"
    output_mode = "update"

    @property
    def table(self) -> KeyedTable:
        return self.warehouse.keyed_table(REPORT_LAYER, self.name, ["hour_start"])

    def transform(self, source: DataFrame) -> DataFrame:
        arrivals = source.select(
            utc_hour("received_at").alias("hour_start"),
            has_unreadable_field().alias("failed"),
            arrival_delay_days().alias("delay"),
        )
        return arrivals.groupBy("hour_start").agg(
            count(lit(1)).alias("record_count"),
            count_if("failed").alias("failed_records"),
            count_if(isnull("delay")).alias("undated_records"),
            count_if(col("delay") > 1).alias("late_records"),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch, label)
