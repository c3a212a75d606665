"""Tests for detecting malformed, duplicate and misspelt feed records. Bad values are synthetic."""

from datetime import timedelta
from hashlib import sha256

from tests.builders import BASE_RECEIVED_AT, records, collect_sorted_rows
from tillstar.audits.feed import find_spelling_variants
from tillstar.audits.screening import (
    ACCEPTED_TABLE,
    explode_failed_fields,
    deduplicate_records,
    quarantine_records,
)
from tillstar.schema import RAW_LAYER
from tillstar.sources.warehouse import Warehouse


def test_valid_records_are_parsed_and_invalid_records_are_quarantined_unchanged(
    spark, tmp_path
):
    feed_df = records(
        spark,
        {"sale_quantity": "-2.9", "sale_date": "  ", "store_name": " Paws "},
        {"sale_quantity": " two ", "sale_date": "2/30/2023", "store_name": " Paws "},
    )
    warehouse = Warehouse(spark, tmp_path)
    quarantined_df = quarantine_records(feed_df, warehouse)
    accepted_df = warehouse.table(RAW_LAYER, ACCEPTED_TABLE).read()

    columns = ("record_id", "sale_quantity", "store_name")
    assert collect_sorted_rows(accepted_df, *columns) == [(1, -2, "Paws")]
    assert collect_sorted_rows(quarantined_df, *columns) == [(2, " two ", " Paws ")]
    assert collect_sorted_rows(explode_failed_fields(quarantined_df)) == [
        (2, "sale_date", "2/30/2023", 2),
        (2, "sale_quantity", " two ", 2),
    ]


def test_deduplication_keeps_earliest_record_and_does_not_merge_key_collisions(spark):
    feed_df = records(
        spark,
        {"store_name": "a||b", "store_location": "c"},
        {
            "store_name": "a||b ",
            "store_location": "c",
            "received_at": BASE_RECEIVED_AT - timedelta(1),
        },
        {"store_name": "a", "store_location": "b||c"},
        {"store_name": "__NULL__"},
        {"store_name": ""},
        {},
    )
    assert collect_sorted_rows(
        deduplicate_records(feed_df), "record_id", "store_name", "copies"
    ) == [
        (2, "a||b ", 2),
        (3, "a", 1),
        (4, "__NULL__", 1),
        (5, "", 2),
    ]


def test_spelling_variants_are_grouped_under_most_frequent_spelling(spark):
    names = ["Café Paws", " Café Paws", "CAFE PAWS", "\tCafé\xa0Paws", "Café Claws"]
    feed_df = records(spark, *({"store_name": name} for name in names))
    canonical_key = sha256(
        "||".join(["Café Paws", *["__NULL__"] * 6]).encode()
    ).hexdigest()
    assert collect_sorted_rows(find_spelling_variants(feed_df)) == [
        ("store", canonical_key, 3, 4, 2)
    ]
