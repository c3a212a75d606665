"""Optional pre-load steps that quarantine unparseable records and deduplicate the feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    min_by,
    size,
    struct,
)

from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import repartition_small_input
from tillstar.schema import PARSED_FIELDS, RAW_LAYER
from tillstar.sources.warehouse import Warehouse
from tillstar.star.records import (
    has_unreadable_field,
    record_fingerprint,
    type_records,
    unreadable_fields,
)

ACCEPTED_TABLE = "accepted_records"
QUARANTINE_TABLE = "quarantined_records"


def quarantine_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each record to the accepted or quarantine table and return the quarantined records.

    Records with an unparseable number or date are stored unchanged, with the field names in
    ``failing_fields``, so they can be fixed and resent. Accepted records are stored typed.
    """
    is_invalid = has_unreadable_field()
    tables = {
        ACCEPTED_TABLE: type_records(
            repartition_small_input(records.filter(~is_invalid))
        ),
        QUARANTINE_TABLE: records.filter(is_invalid).withColumn(
            "failing_fields", unreadable_fields()
        ),
    }
    steps = {
        name: partial(warehouse.store, RAW_LAYER, name, df)
        for name, df in tables.items()
    }
    return run_concurrently(warehouse.spark, steps)[QUARANTINE_TABLE]


def explode_failed_fields(quarantined: DataFrame) -> DataFrame:
    """Return one row per quarantined record and failing field, with its raw value."""
    raw_values = map_from_arrays(lit(list(PARSED_FIELDS)), array(*PARSED_FIELDS))
    return quarantined.withColumn("field_name", explode("failing_fields")).select(
        "record_id",
        "field_name",
        raw_values[col("field_name")].alias("raw_value"),
        size("failing_fields").alias("failed_fields"),
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records on all cleaned fields, keeping the earliest arrival unchanged.

    ``copies`` and ``last_received_at`` cover the whole duplicate group. Partial aggregation
    combines duplicates before the shuffle, so a record resent in a loop does not cause skew.
    """
    earliest_record = min_by(
        struct(*records.columns), struct("received_at", "record_id")
    )
    return (
        repartition_small_input(records)
        .groupBy(record_fingerprint())
        .agg(
            earliest_record.alias("first"),
            count(lit(1)).alias("copies"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("first.*", "copies", "last_received_at")
    )
