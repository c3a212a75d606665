"""Build the six dimension tables from flat records with unparsed string fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    date_format,
    dayofmonth,
    explode,
    isnull,
    lit,
    month,
    quarter,
    trim,
    weekofyear,
    when,
    year,
)

from tillstar.functions.dates import date_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import deduplicate_and_number_hashes
from tillstar.schema import Entity
from tillstar.star.records import type_records, typed, with_business_keys


def aggregate_entity_variants(
    records: DataFrame, entity: Entity, id_column: str = "record_id"
) -> DataFrame:
    """Return one row per distinct combination of the entity's trimmed attribute strings, with
    typed attributes, business key, ``first_id`` and ``record_count``.

    Duplicates are combined map-side, so a hot key shuffles only one row per task and is parsed
    and hashed once.
    """
    trimmed_columns = [trim(name).alias(name) for name in entity.attributes]
    variants = records.groupBy(*trimmed_columns).agg(
        F.min(id_column).alias("first_id"), count(lit(1)).alias("record_count")
    )
    return with_business_keys(type_records(variants), entity)


def build_dimension_rows(
    variants: DataFrame, entity: Entity, offset: int = 0
) -> DataFrame:
    """Deduplicate ``aggregate_entity_variants`` output by business key, keeping the first record's
    attributes, and assign surrogate keys from ``offset + 1`` in business key order."""
    numbered = deduplicate_and_number_hashes(
        variants, entity.business_key, entity.key, offset, ["first_id"]
    )
    return numbered.select(entity.key, *entity.attributes, entity.business_key)


def build_dimension(
    records: DataFrame, entity: Entity, id_column: str = "record_id"
) -> DataFrame:
    """Build the entity's dimension: surrogate key (1..N), typed attributes and business key."""
    return build_dimension_rows(
        aggregate_entity_variants(records, entity, id_column), entity
    )


def build_date_dimension(records: DataFrame) -> DataFrame:
    """Return one row per distinct sale date, with a numeric yyyyMMdd key."""
    raw_dates = records.select("sale_date").distinct()
    # A null filter would be pushed down to the scan, where it would parse every record's date.
    parsed_date = explode(array_compact(array(typed("sale_date"))))
    return (
        raw_dates.select(parsed_date.alias("sale_date"))
        .distinct()
        .select(
            date_key("sale_date").alias("date_key"),
            "sale_date",
            dayofmonth("sale_date").alias("day_of_month"),
            month("sale_date").alias("month_number"),
            date_format("sale_date", "MMMM").alias("month_name"),
            quarter("sale_date").alias("quarter_number"),
            year("sale_date").alias("year_number"),
            weekofyear("sale_date").alias("week_of_year"),
        )
    )


def map_rebuilt_keys(
    dimension: DataFrame, records: DataFrame, entity: Entity
) -> DataFrame:
    """Map existing surrogate keys to those that a rebuild including ``records`` would assign.

    A rebuild numbers members in hash order, so one new member shifts all subsequent keys. Use this
    mapping to rekey downstream copies of the star schema. ``status`` is 'same', 'moved' or 'new'.
    """
    hash_key = entity.business_key
    old = f"old_{entity.key}"
    new = f"new_{entity.key}"
    existing = with_business_keys(dimension, entity).select(
        hash_key, col(entity.key).alias(old)
    )
    hashes = (
        aggregate_entity_variants(records, entity)
        .select(hash_key, "record_count", lit(False).alias("is_stored"))
        .union(existing.select(hash_key, lit(0), lit(True)))
        .groupBy(hash_key)
        .agg(
            F.sum("record_count").alias("record_count"),
            bool_or("is_stored").alias("is_stored"),
        )
    )
    rebuilt = deduplicate_and_number_hashes(hashes, hash_key, new)
    status = (
        when(isnull(old), "new").when(col(old) == col(new), "same").otherwise("moved")
    )
    return (
        lookup_join(existing, {hash_key: rebuilt.filter("is_stored")}, spread_by=old)
        .unionByName(rebuilt.filter("NOT is_stored"), allowMissingColumns=True)
        .select(hash_key, old, new, status.alias("status"), "record_count")
    )
