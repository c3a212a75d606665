"""Star schema load steps, exposed as standalone queries on a dataset.

Queries that write tables use a temporary warehouse and return the data read back from it. To keep
the tables, call the underlying functions or the CLI with your own warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.operators.frames import repartition_small_input
from tillstar.schema import (
    BUSINESS_KEYS,
    CUSTOMER,
    DATE_TABLE,
    FACT_TABLE,
    MEASURES,
    SURROGATE_KEYS,
    PRODUCT,
    SELLER,
    STAR_LAYER,
    STORE,
    SUPPLIER,
    Entity,
)
from tillstar.sources.dataset import read_records
from tillstar.sources.warehouse import Warehouse
from tillstar.star.dimensions import (
    build_date_dimension,
    build_dimension,
    map_rebuilt_keys,
)
from tillstar.star.erasure import ErasedStar
from tillstar.star.export import MonthlyExport
from tillstar.star.facts import facts_from_records, hash_sales
from tillstar.star.history import build_customer_history, build_price_history
from tillstar.star.incremental import extend_dimension, import_star, load_new_records
from tillstar.star.model import Star
from tillstar.star.records import type_records, with_business_keys


def type_sale_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Clean and cast the 50 fields of every record; unparseable values become null."""
    return type_records(repartition_small_input(read_records(spark, dataset))).drop(
        "received_at"
    )


def business_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each record's customer, seller, product, store and supplier hash keys."""
    return hash_sales(read_records(spark, dataset)).select("record_id", *BUSINESS_KEYS)


def _materialize(name: str, df: DataFrame) -> DataFrame:
    return Warehouse.temporary(df.sparkSession).store(STAR_LAYER, name, df)


def _materialize_dimension(
    spark: SparkSession, dataset: str, entity: Entity
) -> DataFrame:
    return _materialize(
        entity.table, build_dimension(read_records(spark, dataset), entity)
    )


def build_dim_customer(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the customer dimension from the records."""
    return _materialize_dimension(spark, dataset, CUSTOMER)


def build_dim_seller(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the seller dimension from the records."""
    return _materialize_dimension(spark, dataset, SELLER)


def build_dim_product(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the product dimension from the records."""
    return _materialize_dimension(spark, dataset, PRODUCT)


def build_dim_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the store dimension from the records."""
    return _materialize_dimension(spark, dataset, STORE)


def build_dim_supplier(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the supplier dimension from the records."""
    return _materialize_dimension(spark, dataset, SUPPLIER)


def build_dim_date(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the date dimension from the records' distinct sale dates."""
    return _materialize(DATE_TABLE, build_date_dimension(read_records(spark, dataset)))


def build_fact_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the fact table from the records, assigning keys in record id order."""
    return _materialize(FACT_TABLE, facts_from_records(read_records(spark, dataset)))


def star_join(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the wide sales table: facts joined to date, customer, product, store and supplier."""
    return Star.at(spark, dataset).wide_sales()


def upsert_dim_customer(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge the records into a copy of the customer dimension; ``is_new`` flags inserted rows."""
    table = Warehouse.temporary(spark).table(STAR_LAYER, CUSTOMER.table)
    customers = Star.at(spark, dataset).dimension(CUSTOMER)
    table.replace(with_business_keys(customers, CUSTOMER))
    max_existing_key = table.highest(CUSTOMER.key)
    extend_dimension(table, CUSTOMER, read_records(spark, dataset), "merge")
    is_new = (
        lit(True) if max_existing_key is None else col(CUSTOMER.key) > max_existing_key
    )
    return table.read().withColumn("is_new", is_new)


def incremental_star_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Incrementally load the records into a copy of the star and return the appended facts."""
    warehouse = Warehouse.temporary(spark)
    import_star(Star.at(spark, dataset), warehouse)
    load_new_records(warehouse, read_records(spark, dataset))
    new_facts = Star.stored_in(warehouse).facts.filter(col("record_id").isNotNull())
    return new_facts.select(
        "fact_sale_key", "record_id", *SURROGATE_KEYS, "date_key", *MEASURES
    )


def erase_inactive_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Erase long-inactive customers in a stored copy of the star and return all customer rows."""
    erasure = ErasedStar(Star.at(spark, dataset), Warehouse.temporary(spark))
    erasure.run()
    return erasure.report()


def customer_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the SCD Type 2 history of every source customer in the records."""
    return _materialize(
        "customer_history", build_customer_history(read_records(spark, dataset))
    )


def product_price_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each source product's list prices with their validity periods and relative changes."""
    return build_price_history(read_records(spark, dataset))


def rebuild_key_map(spark: SparkSession, dataset: str) -> DataFrame:
    """Map existing product keys to the keys that a rebuild including the records would assign."""
    products = Star.at(spark, dataset).dimension(PRODUCT)
    return map_rebuilt_keys(products, read_records(spark, dataset), PRODUCT)


def export_sales_by_month(spark: SparkSession, dataset: str) -> DataFrame:
    """Export wide sales by month, overwrite the latest month, and return totals per partition.

    The latest month is still open, so it is the partition that a daily run overwrites.
    """
    star = Star.at(spark, dataset)
    export = MonthlyExport(
        spark, Warehouse.temporary(spark).location("exports", "sales_by_month")
    )
    export.write_all(star)
    latest_date = star.dates.agg(F.max("sale_date")).first()[0]
    if latest_date:
        export.rewrite_month(star, latest_date.year, latest_date.month)
    return export.totals()
