"""Build the sales fact table: one row per record, with surrogate keys replacing all attributes."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, count_if, lit, substring, unhex

from tillstar.functions.dates import date_key
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import repartition_small_input
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import deduplicate_and_number_hashes, with_row_numbers
from tillstar.operators.staging import stage_and_observe, stage_as_table
from tillstar.schema import (
    BUSINESS_KEYS,
    ENTITIES,
    MEASURES,
    SURROGATE_KEYS,
    SOURCE_IDS,
    Entity,
)
from tillstar.star.records import type_records, with_business_keys

# Maximum number of hex digits that always fit in a positive signed 64-bit integer.
_PREFIX_DIGITS = 15


def hash_sales(
    records: DataFrame,
    id_column: str = "record_id",
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Project records to the fact columns, replacing 43 attributes with five hashed join keys."""
    return with_business_keys(
        type_records(repartition_small_input(records)), *entities
    ).select(
        id_column,
        *SOURCE_IDS,
        *BUSINESS_KEYS,
        date_key("sale_date").alias("date_key"),
        *MEASURES,
    )


def _with_binary_hashes(df: DataFrame) -> DataFrame:
    """Convert business keys from 64 hex digits to 32 bytes, as they dominate join shuffle size."""
    hex_columns = [name for name in BUSINESS_KEYS if (name, "string") in df.dtypes]
    return df.withColumns({name: unhex(name) for name in hex_columns})


def _hash_prefix(business_key: str) -> Column:
    return conv(substring(business_key, 1, _PREFIX_DIGITS), 16, 10).cast("long")


def truncate_hashes(
    sales: DataFrame, dimensions: Mapping[Entity, DataFrame]
) -> tuple[DataFrame, dict[Entity, DataFrame]]:
    """Return the inputs for ``build_facts`` with business keys truncated to 8-byte integers.

    The dimensions must contain every member referenced by the sales, so that a unique prefix
    matches the same member as the full hash. Entities with a prefix collision keep full hashes.
    """

    def build_lookup(entity: Entity) -> DataFrame | None:
        prefix = _hash_prefix(entity.business_key).alias(entity.business_key)
        aggregates = F.min(entity.key).alias(entity.key), count(lit(1)).alias("members")
        lookup, metrics = stage_and_observe(
            dimensions[entity].groupBy(prefix).agg(*aggregates),
            shared=count_if(col("members") > 1),
        )
        return None if metrics["shared"] else lookup.drop("members")

    lookups = run_concurrently(
        sales.sparkSession, {e: partial(build_lookup, e) for e in dimensions}
    )
    truncated = {
        entity: lookup for entity, lookup in lookups.items() if lookup is not None
    }
    prefixes = {
        entity.business_key: _hash_prefix(entity.business_key) for entity in truncated
    }
    return sales.withColumns(prefixes), {**dimensions, **truncated}


def build_facts(
    sales: DataFrame,
    dimensions: Mapping[Entity, DataFrame],
    loaded_at: datetime | None = None,
    after: int = 0,
) -> DataFrame:
    """Build facts from ``hash_sales`` output and dimensions with unique business keys.

    Sales from the raw table keep their ``raw_sale_key``, which is already gapless. Sales from the
    record feed are numbered from ``after + 1`` in ``record_id`` order and keep that ID as their
    last column. The date key is derived from the date and needs no join.
    """
    id_column = sales.columns[0]
    lookups = {
        entity.business_key: _with_binary_hashes(
            dimension.select(entity.business_key, entity.key)
        )
        for entity, dimension in dimensions.items()
    }
    numbered_sales = _with_binary_hashes(sales)
    feed_id_columns = [] if id_column == "raw_sale_key" else [id_column]
    if feed_id_columns:
        numbered_sales = with_row_numbers(
            numbered_sales, feed_id_columns, "raw_sale_key", after
        )
    joined = lookup_join(numbered_sales, lookups, spread_by=id_column, small_first=True)
    return joined.select(
        col("raw_sale_key").alias("fact_sale_key"),
        "raw_sale_key",
        *SOURCE_IDS,
        *SURROGATE_KEYS,
        "date_key",
        *MEASURES,
        lit(loaded_at or datetime.now(UTC)).alias("loaded_at"),
        *feed_id_columns,
    )


def facts_from_records(
    records: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Build only the fact table, with the surrogate keys a full dimension build would assign."""
    sales = stage_as_table(hash_sales(records))

    def build_keys(entity: Entity) -> DataFrame:
        hashes = sales.select(entity.business_key).distinct()
        return deduplicate_and_number_hashes(hashes, entity.business_key, entity.key)

    lookups = run_concurrently(
        records.sparkSession, {e: partial(build_keys, e) for e in ENTITIES}
    )
    return build_facts(sales, lookups, loaded_at).drop("record_id")
