"""Tests for dimensions and facts: initial build, incremental loads, history and export."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    collect_operator_row_counts,
    records,
    collect_sorted_rows,
    new_session_with_conf,
    make_star,
    stopped_at,
)
from tillstar.schema import ENTITIES, FACT_TABLE, STAR_LAYER, STAR_TABLES, STORE, Entity
from tillstar.sources.warehouse import Warehouse
from tillstar.star.dimensions import build_date_dimension, build_dimension
from tillstar.star.erasure import ErasedStar, UsedWarehouseError
from tillstar.star.export import MonthlyExport
from tillstar.star.facts import build_facts, hash_sales
from tillstar.star.history import (
    current_products_table,
    build_customer_history,
    merge_product_batches,
    build_price_history,
)
from tillstar.star.incremental import extend_dimension, import_star, load_new_records
from tillstar.star.model import Star


def test_dimension_deduplication_trims_spaces_but_preserves_case_and_tabs(spark):
    names = ["Paws", " Paws ", "paws", "\tPaws", None, "  ", "__NULL__"]
    stores = build_dimension(
        records(spark, *({"store_name": name} for name in names)), STORE
    )
    members = stores.orderBy("store_bk").collect()
    assert [member.store_key for member in members] == [1, 2, 3, 4]
    assert {member.store_name for member in members} == {"Paws", "paws", "\tPaws", None}


def test_length_prefixed_business_keys_avoid_collisions(spark):
    stores = [("a||b", "c"), ("a", "b||c"), ("__NULL__", "x"), (None, "x"), ("-", "x")]
    sales = records(
        spark, *({"store_name": name, "store_location": loc} for name, loc in stores)
    )
    assert build_dimension(sales, STORE).count() == 3

    entities = [Entity(entity.name, length_prefixed=True) for entity in ENTITIES]
    dimensions = {entity: build_dimension(sales, entity) for entity in entities}
    facts = build_facts(hash_sales(sales, entities=entities), dimensions)
    joined = facts.join(dimensions[Entity("store", length_prefixed=True)], "store_key")
    assert collect_sorted_rows(joined, "record_id", "store_name", "store_location") == [
        (record_id, *store) for record_id, store in enumerate(stores, 1)
    ]


def test_date_dimension_has_one_row_per_valid_date(spark):
    rows = (
        {"sale_date": text} for text in ("1/3/2021", " 01/03/2021", "2/30/2021", None)
    )
    assert collect_sorted_rows(build_date_dimension(records(spark, *rows))) == [
        (20210103, date(2021, 1, 3), 3, 1, "January", 1, 2021, 53)
    ]


def test_extend_dimension_is_idempotent(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table(STAR_LAYER, STORE.table)
    for names in (["Old"], ["Old", "New"], ["New", "Old"]):
        extend_dimension(
            table, STORE, records(spark, *({"store_name": n} for n in names)), "merge"
        )
    assert collect_sorted_rows(table.read(), "store_key", "store_name") == [
        (1, "Old"),
        (2, "New"),
    ]


def test_interrupted_or_overlapping_incremental_loads_append_exactly_once(
    spark, tmp_path
):
    facts = [{"fact_sale_key": 40, "date_key": 20230101}, {"store_key": 9}]
    old_star = make_star(spark, facts, store=[{"store_name": "Old"}] * 2)
    import_star(old_star, Warehouse(spark, tmp_path))
    sales = [
        {"store_name": " Old", "sale_date": "1/1/2023"},
        {"store_name": "New", "sale_date": "1/2/2023"},
        {"store_name": "Newer"},
    ]
    with stopped_at(FACT_TABLE):
        load_new_records(Warehouse(spark, tmp_path), records(spark, *sales[:2]))
    for batch in (sales[:2], sales):
        load_new_records(Warehouse(spark, tmp_path), records(spark, *batch))

    star = Star.at(spark, tmp_path)
    columns = ("fact_sale_key", "record_id", "store_key", "store_name")
    assert collect_sorted_rows(star.sales("store_name"), *columns) == [
        (2, None, 9, None),
        (40, None, 1, "Old"),
        (41, 1, 1, "Old"),
        (42, 2, 10, "New"),
        (43, 3, 11, "Newer"),
    ]
    assert [star.table(name).count() for name in STAR_TABLES] == [2, 1, 1, 1, 4, 1, 5]


def test_customer_history_versions_by_sale_date_and_allows_reverted_values(spark):
    visits = [
        ("3/1/2023", "FR"),
        ("1/1/2023", "FR"),
        ("2/1/2023", "XX"),
        ("2/1/2023", None),
    ]
    visits += [("1/5/2023", "FR"), (None, "DE")]
    rows = (
        {"sale_customer_id": "1", "sale_date": d, "customer_country": c}
        for d, c in visits
    )
    columns = ("version", "valid_from", "valid_to", "is_current", "customer_country")
    assert collect_sorted_rows(
        build_customer_history(records(spark, *rows)), *columns
    ) == [
        (1, date(2023, 1, 1), date(2023, 2, 1), False, "FR"),
        (2, date(2023, 2, 1), date(2023, 3, 1), False, None),
        (3, date(2023, 3, 1), None, True, "FR"),
    ]


@pytest.mark.parametrize("order", ["abc", "cba"])
def test_late_arriving_batch_does_not_overwrite_newer_product(spark, tmp_path, order):
    def make_sale(record_id, product_id, sale_date, price):
        row = {
            "sale_product_id": product_id,
            "sale_date": sale_date,
            "product_price": price,
        }
        return {"record_id": record_id, **row}

    rows_by_batch = {
        "a": [
            make_sale(1, "1", "5/1/2023", None),
            make_sale(2, "2", None, "2"),
            make_sale(3, None, None, "9"),
        ],
        "b": [make_sale(4, "1", "4/1/2023", "4"), make_sale(5, "3", "1/1/2023", "5")],
        "c": [make_sale(6, "1", None, "6"), make_sale(7, "3", "1/1/2023", "7")],
    }
    batches = {label: records(spark, *rows_by_batch[label]) for label in order}
    table = current_products_table(Warehouse(spark, tmp_path))
    with stopped_at("current_products", after_writing=True):
        merge_product_batches(table, batches)
    merge_product_batches(table, batches)
    assert [write.label for write in table.current_writes()] == list(order)
    assert collect_sorted_rows(
        table.read(), "sale_product_id", "record_id", "product_price"
    ) == [
        (1, 1, None),
        (2, 2, 2.0),
        (3, 7, 7.0),
    ]


def test_rewrite_month_preserves_other_partitions(spark, tmp_path):
    def make_sales_star(*sales):
        facts = [
            {"date_key": date_key, "sale_total_price": amount}
            for date_key, amount in sales
        ]
        return make_star(spark, facts)

    export_dir = tmp_path / "export"
    export = MonthlyExport(spark, str(export_dir))
    export.write_all(
        make_sales_star((None, 1.0), (20230105, 2.0), (20230205, 3.0), (20230305, 4.0))
    )
    january_files = set(export_dir.glob("*/month_number=1/*"))
    corrected = make_sales_star(
        (None, 10.0), (20230105, 20.0), (20230205, 30.0), (20230206, 0.005)
    )
    for month in ((None, None), (2023, 2), (2023, 3)):
        export.rewrite_month(corrected, *month)

    reopened = MonthlyExport(spark, str(export_dir))
    assert january_files and set(export_dir.glob("*/month_number=1/*")) == january_files
    assert spark.read.parquet(str(export_dir)).count() == 4
    assert reopened.read_month(2023, 2).count() == 2
    assert collect_sorted_rows(reopened.totals()) == [
        (None, None, 1, None, 10.0),
        (2023, 1, 1, None, 2.0),
        (2023, 2, 2, None, 30.01),
    ]


def make_skewed_star(spark):
    """Build a star schema with half of its sales on one product and some orphaned foreign keys."""
    date_keys = [20230105] * 200 + [20230205] * 30 + [None] * 10
    facts = [
        {"date_key": date_key, "customer_key": i % 7, "product_key": i % 2 or i % 22}
        for i, date_key in enumerate(date_keys)
    ]
    customers = [{"customer_last_name": f"customer {i}"} for i in range(5)]
    products = [{"product_description": f"product {i}"} for i in range(15)]
    return make_star(spark, facts, customer=customers, product=products)


def test_export_shuffles_sales_only_once(spark, tmp_path, monkeypatch):
    # The date dimension is under this broadcast threshold; customers and products exceed it.
    session = new_session_with_conf(spark, autoBroadcastJoinThreshold=300)
    export = MonthlyExport(session, str(tmp_path))
    written = []
    monkeypatch.setattr(
        export, "_swap_in", lambda sales, outdated: written.append(sales)
    )
    export.write_all(make_skewed_star(session))
    export.rewrite_month(make_skewed_star(session), 2023, 1)
    for sales, row_count in zip(written, (240, 200), strict=True):
        assert collect_operator_row_counts(sales).count(("Exchange", row_count)) == 1


def test_export_splits_only_large_partitions_into_multiple_files(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillstar.star.export._SALES_PER_FILE", 50)
    star = make_skewed_star(cluster)
    export_dir = tmp_path / "export"
    export = MonthlyExport(cluster, str(export_dir))
    export.write_all(star)
    row_counts = [
        pq.read_metadata(file).num_rows for file in export_dir.glob("*/*/*.parquet")
    ]
    assert len(row_counts) == 4 + 1 + 1 and max(row_counts) < 100
    expected = star.wide_sales()
    assert collect_sorted_rows(export.read(), *expected.columns) == collect_sorted_rows(
        expected
    )


def test_price_history_uses_last_valid_price_per_day(spark):
    prices = [
        ("1/1/2023", "9"),
        ("1/1/2023", "10"),
        ("1/5/2023", "10.0"),
        ("2/1/2023", "n/a"),
    ]
    prices += [("3/1/2023", "12.5"), (None, "99"), ("4/1/2023", "0"), ("5/1/2023", "5")]
    rows = (
        {"sale_product_id": "1", "sale_date": d, "product_price": p} for d, p in prices
    )
    columns = ("valid_from", "valid_to", "product_price", "price_change")
    assert collect_sorted_rows(
        build_price_history(records(spark, *rows)), *columns
    ) == [
        (date(2023, 1, 1), date(2023, 3, 1), 10.0, None),
        (date(2023, 3, 1), date(2023, 4, 1), 12.5, 0.25),
        (date(2023, 4, 1), date(2023, 5, 1), 0.0, -1.0),
        (date(2023, 5, 1), None, 5.0, None),
    ]


def test_resumed_erasure_removes_pii_of_inactive_customers(spark, tmp_path):
    # Synthetic customers: an active one, their earlier dimension member, one on the retention
    # cutoff, one a day before the cutoff, one with an undated sale and one with no sales.
    names = [
        "Recent",
        "Renamed",
        "Borderline",
        "GoneEarly",
        "GoneUndated",
        "GoneUnused",
    ]
    sales = [
        (1, 7, 20230101),
        (2, 7, 20150101),
        (3, None, 20210101),
        (4, 987654, 20201231),
    ]
    sales += [(5, 987654, None), (9, None, 20150101)]
    facts = [
        {"customer_key": k, "sale_customer_id": id_, "date_key": day}
        for k, id_, day in sales
    ]
    original = Warehouse(spark, tmp_path / "original")
    members = [{"customer_first_name": name} for name in names]
    import_star(make_star(spark, facts, customer=members), original)
    star = Star.stored_in(original)
    with pytest.raises(UsedWarehouseError):
        ErasedStar(star, original).run()

    erasure = ErasedStar(star, Warehouse(spark, tmp_path / "copy"))
    with stopped_at(FACT_TABLE):
        erasure.run()
    erasure.run()
    assert [(*row[:3], *row[-2:]) for row in collect_sorted_rows(erasure.report())] == [
        (1, False, "Recent", 1, 1),
        (2, False, "Renamed", 1, 1),
        (3, False, "Borderline", 1, 0),
        *((key, True, None, int(key != 6), 0) for key in (4, 5, 6, 9)),
    ]
    stored = str(
        [pq.read_table(file).to_pylist() for file in tmp_path.glob("copy/**/*.parquet")]
    )
    old_hash = star.table("dim_customer").filter("customer_key = 4").first().customer_bk
    assert "Renamed" in stored
    assert not any(identifier in stored for identifier in ("Gone", "987654", old_hash))
