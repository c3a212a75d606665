"""Tests that models beat naive baselines on held-out data and handle tiny or empty inputs."""

from datetime import date, timedelta
from random import Random

import duckdb
import numpy as np
import pytest

from tests.builders import collect_sorted_rows, make_star
from tests.sql_check import connect
from tillstar.models import queries
from tillstar.models.anomalies import store_alerts
from tillstar.models.categories import suggest_categories
from tillstar.models.forecast import forecast_total, revenue_forecast
from tillstar.models.recommendations import recommend
from tillstar.models.repeat_purchase import repeat_purchase
from tillstar.models.segments import customer_segments
from tillstar.schema import FACT_TABLE, PRODUCT
from tillstar.star.model import Star


@pytest.fixture(scope="module")
def dataset(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def tables(dataset):
    with connect(dataset) as connection:
        connection.sql(
            "CREATE VIEW dated AS FROM dwh_fact JOIN dwh_date USING (date_key)"
        )
        yield connection


@pytest.fixture(scope="module")
def tiny_star(spark):
    """Build a star of two customers with equivalent history; the first buys again a year later."""
    sales = [(1, 10, 20220105), (2, 20, 20220105), (1, 20, 20230105)]
    sales += [(None, 30, 20220105), (3, 40, None)]
    facts = [
        {
            "sale_customer_id": c,
            "sale_product_id": p,
            "date_key": day,
            "sale_total_price": 5.0,
        }
        for c, p, day in sales
    ]
    return make_star(spark, facts, product=[{"product_name": "Bowl"}])


def roc_auc(scores, labels):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, dataset):
    customers_pdf = queries.customer_segments(spark, dataset).toPandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "purchase_days", "revenue"]].clip(lower=0)
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.revenue.is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.97
    assert (
        sq_distances[range(len(features)), customers_pdf.segment].sum()
        <= 0.3 * features.size
    )


def test_repeat_purchase_beats_recency_and_base_rate_baselines(spark, dataset):
    customers_pdf = queries.repeat_purchase_model(spark, dataset).toPandas()
    labels = customers_pdf.bought_again
    probabilities = customers_pdf.probability
    assert probabilities.between(0, 1).all()
    recency_auc = roc_auc(-customers_pdf.recency_days, labels)
    assert roc_auc(probabilities, labels) > recency_auc
    assert ((probabilities - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)


def test_forecast_beats_prior_year_mean_baseline(spark, dataset, tables):
    tables.register(
        "forecasts", queries.monthly_revenue_forecast(spark, dataset).toArrow()
    )
    month_count, forecast_error, baseline_error = tables.sql("""
        WITH plain AS (
            SELECT [store_country, product_category] AS series, sum(sale_total_price) / 12 AS guess
            FROM dated
            LEFT JOIN dwh_store USING (store_key)
            LEFT JOIN dwh_product USING (product_key)
            WHERE date_diff('month', sale_date, (SELECT min(month_start) FROM forecasts))
                BETWEEN 1 AND 12
            GROUP BY ALL
        )
        SELECT
            count(DISTINCT month_start),
            sum(abs(forecast - revenue)),
            sum(abs(coalesce(guess, 0) - revenue))
        FROM forecasts
        LEFT JOIN plain ON series IS NOT DISTINCT FROM [store_country, product_category]
    """).fetchall()[0]
    assert month_count == 6
    assert forecast_error <= 0.9 * baseline_error


def test_holdout_months_do_not_leak_into_forecast(spark):
    def collect_forecasts(holdout_amount):
        days = [
            int(f"{year}{month:02}01")
            for year in (2021, 2022)
            for month in range(1, 13)
        ]
        amounts = [10.0] * 18 + [holdout_amount] * 6
        facts = [
            {"date_key": day, "sale_total_price": amount}
            for day, amount in zip(days, amounts)
        ]
        return collect_sorted_rows(
            revenue_forecast(make_star(spark, facts)), "revenue", "forecast"
        )

    assert collect_forecasts(999.0) == [(999.0, 10.0)] * 6


def test_forecast_total_captures_seasonality_and_growth_and_ignores_closure():
    first_year = [200.0] + [100.0] * 11
    history = dict(enumerate(first_year + [total * 1.5 for total in first_year]))
    history[15] = 0.0
    assert forecast_total(history, 24) == pytest.approx(450)
    assert forecast_total(history, 27) == pytest.approx(225)
    assert forecast_total({}, 5) == 0


def test_category_model_beats_majority_class_baseline(spark, dataset):
    products_pdf = queries.product_category_model(spark, dataset).toPandas()
    train_pdf, test_pdf = (
        products_pdf[products_pdf.split == name] for name in ("train", "test")
    )
    error_rate = (test_pdf.predicted_category != test_pdf.product_category).mean()
    assert len(test_pdf) >= 50
    assert products_pdf.predicted_category.isin(train_pdf.product_category).all()
    assert (
        error_rate
        <= 0.5
        * (test_pdf.product_category != train_pdf.product_category.mode()[0]).mean()
    )


def test_recommendations_exclude_past_purchases_and_beat_best_seller_hit_rate(
    spark, dataset, tables
):
    tables.register("offers", queries.product_recommendations(spark, dataset).toArrow())
    tables.sql("""
        CREATE TABLE bought AS
        SELECT
            sale_customer_id,
            sale_product_id,
            min(sale_date) <= max(max(sale_date)) OVER () - 180 AS is_history
        FROM dated WHERE sale_customer_id + sale_product_id IS NOT NULL GROUP BY 1, 2;
        CREATE VIEW history AS FROM bought WHERE is_history;
        CREATE TABLE best_sellers AS
        SELECT sale_customer_id, sale_product_id
        FROM (SELECT DISTINCT sale_customer_id FROM history)
        CROSS JOIN (
            SELECT sale_product_id, count(*) AS buyers FROM history
            GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 200
        )
        ANTI JOIN history USING (sale_customer_id, sale_product_id)
        QUALIFY 10 >= row_number() OVER (
            PARTITION BY sale_customer_id ORDER BY buyers DESC, sale_product_id
        )
    """)

    def count_customers(source):
        return tables.sql(
            f"SELECT count(DISTINCT sale_customer_id) FROM {source}"
        ).fetchall()[0][0]

    valid_rankings_sql = """(
        SELECT sale_customer_id FROM offers GROUP BY 1
        HAVING list(position ORDER BY score DESC, position) = range(1, 11)
            AND count(DISTINCT sale_product_id) = 10
    )"""
    assert (
        count_customers(valid_rankings_sql)
        == count_customers("offers")
        == count_customers("history")
    )
    assert count_customers("offers NATURAL JOIN history") == 0
    assert count_customers("offers NATURAL JOIN bought") > count_customers(
        "best_sellers NATURAL JOIN bought"
    )


def test_store_alerts_flag_export_anomalies_but_not_sunday_closures(spark):
    rng, facts = Random(1), []
    anomalies = {
        date(2022, 3, 8): "missing",
        date(2022, 5, 4): "doubled",
        date(2022, 6, 2): "spike",
    }
    for store in (1, 2, 3):
        for day in (date(2022, 1, 1) + timedelta(offset) for offset in range(210)):
            anomaly = anomalies.get(day) if store == 2 else None
            baseline = [30, 30, 30, 30, 40, 70, 0][day.weekday()] * rng.uniform(
                0.8, 1.2
            )
            order_count = round(baseline * {"missing": 0, "spike": 4}.get(anomaly, 1))
            store_day = {"store_key": store, "date_key": int(f"{day:%Y%m%d}")}
            daily_facts = [
                store_day | {"customer_key": key} for key in range(order_count)
            ]
            facts += daily_facts * 2 if anomaly == "doubled" else daily_facts
    alerts_df = store_alerts(make_star(spark, facts))
    assert collect_sorted_rows(alerts_df, "store_key", "sale_date", "alert") == [
        (2, *item) for item in anomalies.items()
    ]


def test_store_alerts_detect_injected_anomalies(spark, dataset):
    star = Star.at(spark, dataset)
    store_counts_df = (
        star.facts.groupBy("store_key").count().orderBy("count", ascending=False)
    )
    top_store, second_store, third_store = (
        store for store, _ in store_counts_df.take(3)
    )
    anomaly_filters = {
        "silent": f"store_key = {top_store} AND date_key >= 20220901",
        "missing": f"store_key = {second_store} AND date_key BETWEEN 20210601 AND 20210614",
        "doubled": f"store_key = {third_store} AND date_key BETWEEN 20211201 AND 20211220",
    }
    facts_df = star.facts.where(
        f"NOT ({anomaly_filters['silent']} OR {anomaly_filters['missing']})"
    )
    facts_df = facts_df.union(facts_df.where(anomaly_filters["doubled"]))
    anomalous_star = Star(
        spark, lambda name: facts_df if name == FACT_TABLE else star.table(name)
    )
    with duckdb.connect() as connection:
        connection.register("found", store_alerts(anomalous_star).toArrow())
        alerts = connection.sql(
            "SELECT *, strftime(sale_date, '%Y%m%d')::INT AS date_key FROM found"
        )

        def count_alerts(condition):
            return len(alerts.filter(condition))

        detected = {
            kind: count_alerts(f"{predicate} AND alert = '{kind}'")
            for kind, predicate in anomaly_filters.items()
        }
        april_outage_count = count_alerts(
            "alert = 'outage' AND date_key // 100 = 202004"
        )
        other_alert_count = count_alerts("date_key // 100 != 202004") - sum(
            detected.values()
        )
    print(f"{detected} of 122, 14 and 20 days; {other_alert_count} other alerts")
    assert (
        detected["silent"] == 122
        and detected["missing"] == 14
        and detected["doubled"] >= 10
    )
    assert (
        april_outage_count
        == 30
        * facts_df.where("date_key < 20200401").select("store_key").distinct().count()
    )
    assert other_alert_count < 300 * 1461 / 1000


def test_category_model_learns_from_rare_token(spark):
    filler = " ".join(f"w{i}" for i in range(70_000))
    rows = [
        ("a", filler, "Toy"),
        ("b", filler, "Toy"),
        ("e", "kibble", "Food"),
        ("f", "kibble"),
    ]
    columns = ("product_name", "product_description", "product_category")
    star = make_star(spark, [], product=[dict(zip(columns, row)) for row in rows])
    predictions = collect_sorted_rows(suggest_categories(star.dimension(PRODUCT)))
    assert predictions[2:] == [
        (3, "Food", "train", "Food"),
        (4, None, "missing", "Food"),
    ]


def test_recommends_co_purchased_products_and_handles_high_volume_customer(spark):
    purchases = {customer: [1, 2] for customer in range(3)} | {
        3: [1],
        99: range(2, 2500),
    }
    purchases |= {customer: [3, 2**32 + 3] for customer in range(10, 14)}
    facts = [
        {"sale_customer_id": customer, "sale_product_id": product, "date_key": 20220105}
        for customer, products in purchases.items()
        for product in products
    ]
    recommendations = collect_sorted_rows(
        recommend(make_star(spark, facts), holdout_days=0).drop("score")
    )
    assert [product for customer, _, product in recommendations if customer == 3][
        :2
    ] == [2, 3]
    assert {product for customer, _, product in recommendations if customer == 99} == {
        1,
        2**32 + 3,
    }


def test_models_handle_tiny_dataset(tiny_star):
    assert collect_sorted_rows(customer_segments(tiny_star)) == [
        (1, 0, 2, 10.0, 1),
        (2, 365, 1, 5.0, 0),
    ]
    assert collect_sorted_rows(repeat_purchase(tiny_star)) == [
        (1, 185, True, 0.25),
        (2, 185, False, 0.25),
    ]
    assert collect_sorted_rows(recommend(tiny_star).drop("score")) == [
        (1, 1, 20),
        (2, 1, 10),
    ]
    assert collect_sorted_rows(suggest_categories(tiny_star.dimension(PRODUCT))) == [
        (1, None, "missing", None)
    ]


@pytest.mark.parametrize(
    "model",
    [customer_segments, repeat_purchase, revenue_forecast, recommend, store_alerts],
)
def test_model_returns_no_rows_for_empty_fact_table(spark, model):
    assert model(make_star(spark, [])).collect() == []
