"""Post-load audits: referential integrity, fragmented ids, and duplicate or inconsistent sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    try_multiply,
    try_subtract,
    when,
)

from tillstar.functions.money import to_decimal, to_micros, coalesce_zero, to_amount
from tillstar.marts.totals import aggregate_sales
from tillstar.operators.frames import union_all
from tillstar.schema import (
    CUSTOMER,
    ENTITIES,
    MEASURES,
    SURROGATE_KEYS,
    PRODUCT,
    SELLER,
    SOURCE_IDS,
)
from tillstar.star.model import Star

# Allowed difference between a sale total and price times quantity: one cent, in micros.
_TOLERANCE_MICROS = 10_000


def _audit_foreign_key(
    facts: DataFrame, dimension_name: str, dimension: DataFrame
) -> DataFrame:
    key = f"{dimension_name}_key"
    key_totals = aggregate_sales(facts, key).join(
        dimension.select(key, lit(True).alias("stored")), key, "full"
    )
    in_dimension = col("stored").isNotNull()
    is_orphan = ~in_dimension & col(key).isNotNull()

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col(column))))

    return key_totals.agg(
        lit(dimension_name).alias("dimension"),
        count_if(in_dimension).alias("member_count"),
        count_if(col("order_count").isNull()).alias("unused_members"),
        sum_if("order_count", in_dimension).alias("matched_facts"),
        sum_if("order_count", col(key).isNull()).alias("null_key_facts"),
        sum_if("order_count", is_orphan).alias("orphan_facts"),
        count_if(is_orphan).alias("orphan_keys"),
        to_amount(sum_if("amount", is_orphan)).alias("orphan_revenue"),
    )


def audit_referential_integrity(star: Star) -> DataFrame:
    """Count facts with null or orphaned foreign keys, and unreferenced members, per dimension."""
    dimensions = {"date": star.dates, **{e.name: star.dimension(e) for e in ENTITIES}}
    return union_all(
        _audit_foreign_key(star.facts, name, df) for name, df in dimensions.items()
    )


def find_fragmented_source_ids(star: Star) -> DataFrame:
    """Find customer, seller and product source ids that map to multiple dimension members.

    Each such id appears in multiple report rows. ``main_key`` is the member with the most orders.
    """
    key_structs = (
        struct(
            lit(entity.name).alias("entity"),
            col(f"sale_{entity.name}_id").cast("long").alias("source_id"),
            col(entity.key).alias("key"),
        )
        for entity in (CUSTOMER, SELLER, PRODUCT)
    )
    key_references = star.facts.select(inline(array(*key_structs))).dropna(
        subset="source_id"
    )
    return (
        key_references.groupBy("entity", "source_id", "key")
        .count()
        .groupBy("entity", "source_id")
        .agg(
            count(lit(1)).alias("member_count"),
            F.sum("count").alias("order_count"),
            min_by("key", struct(-col("count"), "key")).alias("main_key"),
            F.max("count").alias("main_order_count"),
        )
        .filter(col("member_count") > 1)
    )


def find_duplicate_facts(star: Star) -> DataFrame:
    """Find sales loaded more than once and the amount by which they overstate reported revenue.

    Facts are duplicates if they match on every column except their own ids and load timestamp.
    """
    duplicate_count = count(lit(1)) - 1
    return (
        star.facts.groupBy(*SOURCE_IDS, *SURROGATE_KEYS, "date_key", *MEASURES)
        .agg(
            F.min("fact_sale_key").alias("first_fact_key"),
            duplicate_count.alias("surplus_copies"),
            to_amount(to_decimal("sale_total_price") * duplicate_count).alias(
                "surplus_revenue"
            ),
        )
        .filter(col("surplus_copies") > 0)
        .select(
            "first_fact_key",
            "store_key",
            "date_key",
            "surplus_copies",
            "surplus_revenue",
        )
    )


def audit_sale_consistency(star: Star) -> DataFrame:
    """For each store, count sales whose total differs from price times quantity, returns, and
    sales dated before the product's release or after its expiry."""
    sales = star.sales(
        "sale_date", "product_price", "product_release_date", "product_expiry_date"
    )
    quantity = col("sale_quantity")
    sale_date = col("sale_date")
    is_incomplete = (
        isnull(quantity) | isnull("sale_total_price") | isnull("product_price")
    )
    expected_total = try_multiply(to_micros("product_price"), quantity)
    diff = try_subtract(to_micros("sale_total_price"), expected_total)
    # A null difference means the arithmetic overflowed or an input is not a number.
    total_matches = coalesce(
        diff.between(-_TOLERANCE_MICROS, _TOLERANCE_MICROS), lit(False)
    )
    return sales.groupBy("store_key").agg(
        count(lit(1)).alias("order_count"),
        count_if(is_incomplete).alias("incomplete"),
        count_if(~is_incomplete & ~total_matches).alias("total_mismatch"),
        count_if(quantity < 0).alias("negative_quantity"),
        count_if(sale_date < col("product_release_date")).alias("before_release"),
        count_if(sale_date > col("product_expiry_date")).alias("after_expiry"),
    )
