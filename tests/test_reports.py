"""Tests for report business rules and query plans, using small, hand-verifiable inputs."""

import re
from datetime import date

import pytest

from tests.builders import records, collect_sorted_rows, make_star
from tillstar.analytics.returns import match_returns
from tillstar.audits.star import find_duplicate_facts
from tillstar.marts import queries
from tillstar.marts.catalog import STORE_SALES, SchemaMismatchError
from tillstar.marts.entities import product_sales, store_sales
from tillstar.marts.trends import revenue_bridge, revenue_cube


def make_sales_by(key_column, *sales):
    return [
        {key_column: key, "sale_total_price": amount, "sale_quantity": 1}
        for key, amount in sales
    ]


def test_ranks_and_group_totals_use_rounded_revenue(spark):
    locations = [("Paris", "FR"), ("Paris", "FR"), ("Paris", "US")]
    star = make_star(
        spark,
        make_sales_by(
            "store_key", (1, 1.005), (2, 1.014), (3, -2.0), (3, None), (8, None)
        ),
        store=[
            {"store_city": city, "store_country": country}
            for city, country in locations
        ],
    )
    assert collect_sorted_rows(store_sales(star).drop("store_name")) == [
        (1, "Paris", "FR", 1.01, 1, 1.01, 1, 2.02, 2.02),
        (2, "Paris", "FR", 1.01, 1, 1.01, 2, 2.02, 2.02),
        (3, "Paris", "US", -2.0, 2, -2.0, 3, -2.0, -2.0),
        (8, None, None, None, 1, None, 4, None, None),
    ]


def test_reviews_count_once_per_sale(spark):
    product = {"product_rating": 2.675, "product_reviews": 2_000_000_000}
    star = make_star(
        spark, make_sales_by("product_key", (1, 1.0), (1, 1.0)), product=[product]
    )
    assert collect_sorted_rows(product_sales(star), "avg_rating", "total_reviews") == [
        (2.68, 4_000_000_000)
    ]


def test_report_with_mismatched_schema_is_rejected(spark):
    report_df = store_sales(make_star(spark, []))
    downcast_df = report_df.withColumn("order_count", report_df.order_count.cast("int"))
    for invalid_df in (
        downcast_df,
        report_df.drop("avg_check"),
        report_df.select(report_df.columns[::-1]),
    ):
        with pytest.raises(SchemaMismatchError):
            STORE_SALES.checked(invalid_df)


def test_revenue_bridge_reconciles_list_value_to_revenue(spark):
    rows = [(20230105, 1, 2, 18.0), (20230106, 1, -1, -9.0), (20230107, 2, 3, 4.5)]
    rows += [(20230108, 1, None, 1.0), (20230109, 1, 5, None), (None, 1, 1, 10.5)]
    columns = ("date_key", "product_key", "sale_quantity", "sale_total_price")
    facts = [dict(zip(columns, row)) for row in rows]
    assert collect_sorted_rows(
        revenue_bridge(make_star(spark, facts, product=[{"product_price": 10.0}]))
    ) == [
        (None, 10.0, -0.5, 0.0, 10.5),
        (date(2023, 1, 1), 25.5, 2.0, 9.0, 14.5),
    ]


def test_facts_are_duplicates_only_when_all_attributes_match(spark):
    sale = {"date_key": 20230105, "sale_quantity": 1, "sale_total_price": 1.0025}
    facts = [
        sale | {"source_row_id": 2},
        sale,
        {},
        sale,
        sale | {"store_key": 2},
        sale,
        {},
    ]
    assert collect_sorted_rows(find_duplicate_facts(make_star(spark, facts))) == [
        (2, 1, 20230105, 2, 2.01),
        (3, 1, None, 1, None),
    ]


def test_returns_match_latest_purchase_on_or_before_return_date(spark):
    rows = [
        (20230101, -1),
        (20230102, 3),
        (20230102, 2),
        (20230102, -1),
        (20230109, -2),
    ]
    rows += [(20230201, 1), (20230203, -1), (None, -1), (20230204, 0)]
    ids = {"sale_customer_id": 1, "sale_product_id": 1}
    facts = [
        {"date_key": day, "sale_quantity": quantity, **ids} for day, quantity in rows
    ]
    facts += [
        facts[1] | {"sale_customer_id": None},
        facts[4] | {"sale_customer_id": None},
    ]
    assert collect_sorted_rows(
        match_returns(make_star(spark, facts)).drop("return_date")
    ) == [
        (1, 1, None, None, None),
        (4, 1, 3, 0, True),
        (5, 2, 3, 7, True),
        (7, 1, 6, 2, False),
        (8, 1, None, None, None),
        (11, 2, None, None, None),
    ]


@pytest.fixture(scope="module")
def dozen(spark):
    """Build a star with 12 customers, products, stores and suppliers.

    Member n has one sale with quantity and total price n, and is grouped under "odd" or "even".
    """
    parity_by_key = {n: "odd" if n % 2 else "even" for n in range(1, 13)}
    columns = (
        "customer_key",
        "product_key",
        "store_key",
        "supplier_key",
        "sale_quantity",
    )
    return make_star(
        spark,
        [
            dict.fromkeys(columns, n) | {"sale_total_price": float(n)}
            for n in parity_by_key
        ],
        customer=[{"customer_country": parity} for parity in parity_by_key.values()],
        supplier=[{"supplier_country": parity} for parity in parity_by_key.values()],
        store=[
            {"store_city": parity, "store_country": "all"}
            for parity in parity_by_key.values()
        ],
        product=[
            {
                "product_category": parity,
                "product_rating": 5 - n / 4,
                "product_reviews": 13 - n,
            }
            for n, parity in parity_by_key.items()
        ],
    )


@pytest.mark.parametrize("fact_count", [60, 120])
def test_revenue_cube_scales_customer_partitions_with_fact_count(
    spark, monkeypatch, capsys, fact_count
):
    monkeypatch.setattr("tillstar.marts.trends._FACTS_PER_TASK", 10, raising=False)
    facts = [{"customer_key": i % 25} for i in range(fact_count)]
    cube_df = revenue_cube(make_star(spark, facts))
    cube_df.explain()
    repartition_pattern = (
        r"hashpartitioning\(customer_key#\w+, (\d+)\), REPARTITION_BY_NUM"
    )
    assert re.findall(repartition_pattern, capsys.readouterr().out) == [
        str(fact_count // 10)
    ]
    counts = collect_sorted_rows(cube_df, "rolled_up", "order_count", "customer_count")
    assert counts == [(rolled_up, fact_count, 25) for rolled_up in range(8)]
