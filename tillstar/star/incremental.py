"""Append-only incremental loads of the star schema. Existing rows and keys never change.

Dimension rows are appended before the facts that reference them, and each append is atomic. If a
load fails in between, the retry finds the dimension rows already stored and reuses their keys.

Cost scales with the incoming batch, not the star: no existing table is shuffled or rewritten, and
only the latest write of the fact table is read.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.sizing import fits_broadcast
from tillstar.operators.staging import scratch_scope, stage, stage_as_table
from tillstar.schema import (
    DATE_TABLE,
    ENTITIES,
    FACT_TABLE,
    SURROGATE_KEYS,
    STAR_LAYER,
    STAR_TABLES,
    Entity,
)
from tillstar.sources.warehouse import Table, Warehouse
from tillstar.star.dimensions import (
    build_date_dimension,
    build_dimension_rows,
    aggregate_entity_variants,
)
from tillstar.star.facts import truncate_hashes, build_facts, hash_sales
from tillstar.star.model import Star, require_finished_load
from tillstar.star.records import with_business_keys

_IMPORT_LABEL = "import"
# Single-row table of the maximum surrogate keys in the imported facts, including orphan keys.
_RESERVED_KEYS_TABLE = "reserved_keys"


def import_star(star: Star, warehouse: Warehouse) -> None:
    """Copy an externally built star into the warehouse and prepare it for incremental loads."""
    reserved_keys = star.facts.agg(*(F.max(key).alias(key) for key in SURROGATE_KEYS))
    warehouse.table(STAR_LAYER, _RESERVED_KEYS_TABLE).replace(
        reserved_keys, _IMPORT_LABEL
    )
    tables = {name: star.table(name) for name in STAR_TABLES}
    for entity in ENTITIES:
        tables[entity.table] = with_business_keys(tables[entity.table], entity)
    run_concurrently(
        warehouse.spark,
        {
            name: partial(warehouse.table(STAR_LAYER, name).replace, df, _IMPORT_LABEL)
            for name, df in tables.items()
        },
    )


def _read_reserved_keys(warehouse: Warehouse) -> dict[str, int | None]:
    if not warehouse.table(STAR_LAYER, FACT_TABLE).holds(_IMPORT_LABEL):
        return {}
    return warehouse.table(STAR_LAYER, _RESERVED_KEYS_TABLE).read().first().asDict()


def _append(table: Table, df: DataFrame, label: str) -> None:
    """Cast to the table's column types and append; an imported star may use wider types."""
    if table.exists():
        target_types = {
            field.name: field.dataType.simpleString() for field in table.schema()
        }
        cast_cols = [
            name for name, dtype in df.dtypes if target_types.get(name, dtype) != dtype
        ]
        df = df.withColumns(
            {name: col(name).cast(target_types[name]) for name in cast_cols}
        )
    table.append(df, label)


def extend_dimension(
    table: Table,
    entity: Entity,
    records: DataFrame,
    label: str,
    reserved: int | None = None,
) -> DataFrame:
    """Append the new dimension members found in the records, in business key order.

    New surrogate keys start after the maximum existing key, or ``reserved`` if that is higher.
    Returns the surrogate key for each business key in the records, using the lowest one if an
    import introduced duplicates.
    """
    hash_col = entity.business_key
    key_col = entity.key
    incoming = aggregate_entity_variants(records, entity)
    max_key = max(
        (key for key in (table.highest(key_col), reserved) if key is not None),
        default=0,
    )
    if not table.exists():
        table.append(build_dimension_rows(incoming, entity, max_key), label)
        return table.read()

    existing = table.read().select(hash_col, key_col)
    if not fits_broadcast(existing):
        incoming = stage_as_table(incoming)
        existing = stage_as_table(existing.join(incoming, hash_col, "left_semi"))
    new_rows = build_dimension_rows(
        incoming.join(existing, hash_col, "left_anti"), entity, max_key
    )
    if not new_rows.isEmpty():
        _append(table, new_rows, label)
    return (
        existing.groupBy(hash_col)
        .agg(F.min(key_col).alias(key_col))
        .union(new_rows.select(hash_col, key_col))
    )


def extend_dates(table: Table, records: DataFrame, label: str) -> None:
    """Append the sale dates that are missing from the date dimension."""
    dates = build_date_dimension(records)
    if table.exists():
        dates = stage(dates.join(table.read(), "date_key", "left_anti"))
        if dates.isEmpty():
            return
    _append(table, dates, label)


def append_to_star(warehouse: Warehouse, records: DataFrame, label: str) -> None:
    """Append one fact per record, along with any missing dimension members and dates.

    Appended facts keep their ``record_id``. New surrogate keys start above every key in use,
    including those of orphan facts, so an existing fact never ends up referencing a new member.
    """
    require_finished_load(warehouse)
    get_table = partial(warehouse.table, STAR_LAYER)
    reserved_keys = _read_reserved_keys(warehouse)
    tasks = {
        "last_fact": partial(get_table(FACT_TABLE).highest, "fact_sale_key"),
        "dates": partial(extend_dates, get_table(DATE_TABLE), records, label),
    }
    for entity in ENTITIES:
        dimension = get_table(entity.table)
        reserved_key = reserved_keys.get(entity.key)
        tasks[entity] = partial(
            extend_dimension, dimension, entity, records, label, reserved_key
        )
    with scratch_scope(warehouse.spark):
        results = run_concurrently(warehouse.spark, tasks)
        dimension_keys = {entity: results[entity] for entity in ENTITIES}
        sales, key_lookups = truncate_hashes(hash_sales(records), dimension_keys)
        facts = build_facts(
            stage_as_table(sales), key_lookups, after=results["last_fact"] or 0
        )
        _append(get_table(FACT_TABLE), facts, label)


def load_new_records(
    warehouse: Warehouse, records: DataFrame, label: str = "increment"
) -> None:
    """Load the records whose ``record_id`` is not in the fact table yet.

    Rerunning a load or loading overlapping batches creates no duplicates.
    The scan skips fact files whose ids fall outside the batch's id range.
    """
    facts = warehouse.table(STAR_LAYER, FACT_TABLE)
    with scratch_scope(warehouse.spark):
        if facts.exists() and "record_id" in facts.schema().names:
            min_id, max_id = records.agg(F.min("record_id"), F.max("record_id")).first()
            loaded_ids = (
                facts.read()
                .select("record_id")
                .filter(col("record_id").between(min_id, max_id))
            )
            if not loaded_ids.isEmpty():
                records = stage_as_table(
                    records.join(loaded_ids, "record_id", "left_anti")
                )
        append_to_star(warehouse, records, label)
