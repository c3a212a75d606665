"""Test that sketch estimates match exact results within their stated error bounds."""

import pytest

from tests.sql_check import connect
from tillstar.analytics import queries
from tillstar.definitions import load_sql_definitions
from tillstar.schema import ENTITIES


@pytest.fixture(scope="module")
def dataset(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def exact(dataset):
    with connect(dataset) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def test_dimension_sizes(spark, dataset, exact):
    count_exprs = ", ".join(
        f"count(DISTINCT {entity.business_key})" for entity in ENTITIES
    )
    ((total, *sizes),) = exact(
        f"SELECT count(*), {count_exprs} FROM ({load_sql_definitions()['hashed_records']})"
    )
    actual = queries.approx_dimension_sizes(spark, dataset).collect()
    assert {row.entity: row[1:] for row in actual} == {
        entity.name: (total, pytest.approx(size, rel=0.03))
        for entity, size in zip(ENTITIES, sizes)
    }


def test_distinct_customers(spark, dataset, exact):
    expected = exact("""
        SELECT store_key, period, count(*), count(DISTINCT sale_customer_id)
        FROM dwh_fact JOIN dwh_date USING (date_key),
            unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y'), 'all']) periods(period)
        GROUP BY ALL
    """)
    actual = queries.approx_distinct_customers(spark, dataset).collect()
    assert {row[:3]: row[3] for row in actual} == {
        row[:3]: pytest.approx(row[3], rel=0.03, abs=1) for row in expected
    }


def test_check_quantiles_are_observed_amounts_within_rank_error(spark, dataset, exact):
    store_amounts = exact("""
        SELECT store_key, list(sale_total_price ORDER BY sale_total_price)
        FROM dwh_fact WHERE sale_total_price IS NOT NULL GROUP BY ALL
    """)
    actual = {
        row[0]: row[1:]
        for row in queries.approx_check_quantiles(spark, dataset).collect()
    }
    assert len(actual) == len(store_amounts)
    for store, amounts in store_amounts:
        count, *estimates = actual[store]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank, max_rank = (
                int((quantile + error) * count) for error in (-0.001, 0.001)
            )
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank + 1]


def test_best_sellers(spark, dataset, exact):
    order_counts = dict(
        exact("SELECT sale_product_id, count(*) FROM dwh_fact GROUP BY ALL")
    )
    order_counts.pop(None, None)
    total = sum(order_counts.values())
    actual = {
        row[0]: row[1:] for row in queries.approx_best_sellers(spark, dataset).collect()
    }
    assert actual.keys() >= {
        product for product, count in order_counts.items() if count >= 0.002 * total
    }
    for product, metrics in actual.items():
        assert order_counts[product] >= 0.001 * total
        assert metrics == (
            pytest.approx(order_counts[product], abs=0.0005 * total),
            total,
        )
