"""Tests that lookup joins match a left join regardless of join strategy."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import make_df, collect_sorted_rows, new_session_with_conf
from tillstar.operators.joins import lookup_join, with_group_totals
from tillstar.operators.sizing import estimate_size_bytes, fits_broadcast

SALES = [(id_, [7, 7, 7, 7, None, id_ % 500][id_ % 6]) for id_ in range(3000)]
PRODUCT_NAMES = {None: "nothing", **{key: f"product {key}" for key in range(1, 400)}}


def join_sales_with_names(spark, **options):
    names_df = make_df(spark, "key bigint, name string", PRODUCT_NAMES.items())
    return lookup_join(
        make_df(spark, "id int, key int", SALES), {"key": names_df}, "id", **options
    )


def capture_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_lookup_join_matches_left_join(request, session, match_nulls):
    result_df = join_sales_with_names(
        request.getfixturevalue(session), match_nulls=match_nulls
    )
    names_by_key = PRODUCT_NAMES if match_nulls else {**PRODUCT_NAMES, None: None}
    assert collect_sorted_rows(result_df) == [
        (id_, key, names_by_key.get(key)) for id_, key in SALES
    ]


def test_skewed_join_key_is_spread_across_partitions(cluster):
    session = cluster.newSession()
    for name, value in cluster.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    partition_counts_df = (
        join_sales_with_names(session)
        .groupBy(spark_partition_id())
        .agg(F.count("name"))
    )
    assert max(count for _, count in partition_counts_df.collect()) < len(SALES) / 4


def test_lookup_table_is_broadcast_only_within_threshold(spark, capsys):
    assert "BroadcastHashJoin" in capture_query_plan(
        join_sales_with_names(spark), capsys
    )
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" not in capture_query_plan(
        join_sales_with_names(low_threshold_session), capsys
    )


def test_join_is_salted_when_uncompressed_lookup_is_too_large_to_broadcast(
    spark, tmp_path, capsys
):
    session = new_session_with_conf(spark, autoBroadcastJoinThreshold="1m")
    path = str(tmp_path / "names")
    session.range(400).selectExpr(
        "id AS key", "repeat('x', 30000) AS name"
    ).write.parquet(path)
    names_df = session.read.parquet(path)
    assert estimate_size_bytes(names_df) < 2**20 and not fits_broadcast(names_df)
    plan = capture_query_plan(
        lookup_join(
            make_df(session, "id int, key int", SALES), {"key": names_df}, "id"
        ),
        capsys,
    )
    assert "Broadcast" not in plan and "_salt" in plan


def test_group_totals_treat_null_as_a_group(cluster):
    sales_df = make_df(cluster, "id int, key int", SALES)
    group_sizes = Counter(key for _, key in SALES)
    result_df = with_group_totals(sales_df, "key", "id", size=F.count(lit(1)))
    assert collect_sorted_rows(result_df) == [
        (id_, key, group_sizes[key]) for id_, key in SALES
    ]
