"""Tests for ranks, running totals, quartiles and sampling against pure-Python reference results."""

import hashlib
import math
from itertools import accumulate
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, spark_partition_id

from tests.builders import (
    make_df,
    collect_operator_row_counts,
    collect_sorted_rows,
    new_session_with_conf,
)
from tillstar.operators.order_statistics import quartiles, stratified_sample
from tillstar.operators.ranking import (
    deduplicate_and_number_hashes,
    with_row_numbers,
    with_running_totals,
    top_rows,
    top_rows_per_group,
)

random = Random(1)
SCORES = [
    (key, random.choice([None, 5, 5, 5, random.randrange(-50, 50)]))
    for key in range(900)
]
EXPECTED_KEY_ORDER = [
    key for key, _ in sorted(SCORES, key=lambda row: (row[1] is None, -(row[1] or 0)))
]


def sha256(value):
    return hashlib.sha256(str(value).encode()).hexdigest()


def scores(spark):
    return make_df(spark, "key bigint, score int", SCORES)


def order_by_score_desc():
    return [desc_nulls_last("score"), "key"]


def test_row_numbers_are_consecutive_across_partitions(cluster):
    numbered_df = with_row_numbers(
        scores(cluster), order_by_score_desc(), "rank", after=2**40
    )
    assert collect_sorted_rows(numbered_df, "rank", "key") == list(
        enumerate(EXPECTED_KEY_ORDER, 2**40 + 1)
    )


def test_skewed_sort_key_is_spread_across_partitions(cluster):
    numbered_df = with_row_numbers(scores(cluster), order_by_score_desc(), "rank")
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 0.45 * len(SCORES)


def test_with_row_numbers_handles_empty_input(cluster):
    assert (
        with_row_numbers(scores(cluster).filter("key < 0"), ["key"], "rank").count()
        == 0
    )


def test_deduplication_keeps_first_row_per_hash_and_numbers_in_hash_order(cluster):
    rows = [(sha256(key % 200), -key) for key in range(600)]
    numbered_df = deduplicate_and_number_hashes(
        make_df(cluster, "hash string, id int", rows), "hash", "key", 10, ["id"]
    )
    expected_rows = sorted(rows[400:])
    assert collect_sorted_rows(numbered_df) == [
        (*row, key) for key, row in enumerate(expected_rows, 11)
    ]


def test_running_totals_accumulate_across_partitions(cluster):
    increments = {"total": col("score"), "place": lit(1)}
    totals_df = with_running_totals(scores(cluster).fillna(0), ["key"], **increments)
    expected = accumulate(score or 0 for _, score in SCORES)
    assert collect_sorted_rows(totals_df, "place", "total") == list(
        enumerate(expected, 1)
    )


def test_top_rows_overall_and_per_group(cluster):
    top_overall_df = top_rows(scores(cluster), order_by_score_desc(), 4, "rank")
    assert collect_sorted_rows(top_overall_df, "rank", "key") == list(
        enumerate(EXPECTED_KEY_ORDER[:4], 1)
    )

    parity_df = scores(cluster).withColumn("half", col("key") % 2)
    top_per_group_df = top_rows_per_group(
        parity_df, ["half"], order_by_score_desc(), 2, "rank"
    )
    assert collect_sorted_rows(top_per_group_df, "half", "rank", "key") == [
        (parity, rank, key)
        for parity in (0, 1)
        for rank, key in enumerate(
            [key for key in EXPECTED_KEY_ORDER if key % 2 == parity][:2], 1
        )
    ]


def test_quartiles_use_nearest_rank_method(cluster):
    rng = Random(2)
    sizes = (1, 2, 3, 4, 5, 400)
    groups = {n: sorted(rng.randrange(-9, 30) / 2 for _ in range(n)) for n in sizes}
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    result_df = quartiles(
        make_df(cluster, "shop int, paid double", [*rows, (0, None)]), "shop", "paid"
    )
    assert collect_sorted_rows(result_df) == [
        (n, values[math.ceil(n / 4) - 1], values[math.ceil(3 * n / 4) - 1])
        for n, values in groups.items()
    ]


def test_stratified_sample_selects_lowest_hashes_per_group(cluster):
    groups = {None: range(1), 1: range(10, 20), 2: range(20, 31), 3: range(1000, 3001)}
    df = make_df(
        cluster,
        "id bigint, shop int",
        [(i, g) for g, ids in groups.items() for i in ids],
    )
    expected = []
    for shop, ids in groups.items():
        sampled_ids = sorted(ids, key=sha256)[: math.ceil(len(ids) / 10)]
        expected += [(id_, shop, len(ids) / len(sampled_ids)) for id_ in sampled_ids]
    assert collect_sorted_rows(
        stratified_sample(df, "shop", "id", one_in=10)
    ) == sorted(expected)


def test_stratified_sample_prefilters_rows_before_quota_join(spark):
    session = new_session_with_conf(spark, autoBroadcastJoinThreshold="64k")
    df = session.range(300_000).selectExpr("id", "id % 1000 AS shop")
    row_counts = collect_operator_row_counts(
        stratified_sample(df, "shop", "id", one_in=100)
    )
    assert 3000 <= max(count for _, count in row_counts) < 3300
