"""Slowly changing dimension (SCD) tables keyed by source id.

The star's dimensions treat every attribute change as a new member. These tables are keyed by the
source system's ids instead: Type 1 keeps only the current state, and Type 2 keeps every version
with its validity period.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    try_divide,
)

from tillstar.operators.staging import scratch_scope, stage_as_table
from tillstar.schema import CUSTOMER, PRODUCT, STAR_LAYER
from tillstar.sources.warehouse import KeyedTable, Warehouse
from tillstar.star.records import type_records, typed


def current_products_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(STAR_LAYER, "current_products", ["sale_product_id"])


def _get_latest_products(df: DataFrame) -> DataFrame:
    """Return the latest row per product by sale date, breaking ties by highest record id."""
    state = struct("record_id", "sale_date", *PRODUCT.attributes)
    # Within a struct, a null date sorts before any non-null date.
    latest = max_by(state, struct("sale_date", "record_id")).alias("latest")
    return (
        df.groupBy("sale_product_id").agg(latest).select("sale_product_id", "latest.*")
    )


def merge_products(table: KeyedTable, records: DataFrame, label: str) -> None:
    """Upsert the latest state of each product in a batch of records.

    Only a later sale overwrites an existing row, so the merge is idempotent and order-independent.
    """
    latest = _get_latest_products(
        type_records(records).dropna(subset="sale_product_id")
    )
    with scratch_scope(table.spark):
        if table.exists():
            incoming = stage_as_table(latest)
            existing = table.read().join(incoming, "sale_product_id", "left_semi")
            latest = _get_latest_products(existing.unionByName(incoming))
        table.upsert(latest, label)


def merge_product_batches(table: KeyedTable, batches: Mapping[str, DataFrame]) -> None:
    """Merge labelled batches in order, skipping those committed by an earlier run."""
    for label, records in batches.items():
        if not table.holds(label):
            merge_products(table, records, label)


def build_scd2_history(
    records: DataFrame, id_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 rows per source id, valid from ``valid_from`` to ``valid_to`` (exclusive).

    Each day's state comes from its last record. Records are aggregated by day first, so a window
    partition has at most one row per calendar day, however frequent the id is.
    """
    daily_states = (
        type_records(records)
        .dropna(subset=[id_col, "sale_date"])
        .groupBy(id_col, col("sale_date").alias("valid_from"))
        .agg(max_by(struct(*attributes), "record_id").alias("state"))
    )
    window = Window.partitionBy(id_col).orderBy("valid_from")
    has_changed = ~col("state").eqNullSafe(lag("state").over(window))
    valid_to = lead("valid_from").over(window)
    return (
        daily_states.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            id_col,
            row_number().over(window).alias("version"),
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            "state.*",
        )
    )


def build_customer_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each source customer's attributes."""
    return build_scd2_history(records, "sale_customer_id", CUSTOMER.attributes)


def build_price_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each source product's list price, with the relative
    ``price_change`` from the previous version. Records without a parseable price are ignored.
    """
    priced_records = records.filter(isnotnull(typed("product_price")))
    window = Window.partitionBy("sale_product_id").orderBy("valid_from")
    price_change = try_divide("product_price", lag("product_price").over(window)) - 1
    return build_scd2_history(
        priced_records, "sale_product_id", ["product_price"]
    ).withColumn("price_change", price_change)
