"""Test sharding by rendezvous hashing: distribution, stability and slot assignment."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tillstar.llm.queries import SHARDS, shard_assignments
from tillstar.llm.sharding import assign_shards, shard_for_key, write_shards


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (s, slot) for s in sorted(sizes) for slot in range(sizes[s])
    ]


def count_shard_moves(spark, old_weights, new_weights):
    shards = (
        shard_for_key(col("id"), weights) for weights in (old_weights, new_weights)
    )
    return Counter(map(tuple, spark.range(40_000).select(*shards).collect()))


def test_query_assigns_every_row_and_moves_rows_only_to_new_shard(
    spark, corpus, corpus_texts
):
    actual = collect_sorted_rows(shard_assignments(spark, corpus))
    encoded = ((doc_id, text.encode()) for doc_id, text in corpus_texts)
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert [row[:4] for row in actual] == sort_rows(expected)
    assert_contiguous_slots([row[4:6] for row in actual])
    assert all(
        0 <= shard < SHARDS and new_shard in (shard, SHARDS)
        for *_, shard, _, new_shard in actual
    )


def test_adding_shard_rebalances_by_weight_with_minimal_movement(spark):
    move_counts = count_shard_moves(spark, [1, 2, 5], [1, 2, 5, 2])
    assert {new for old, new in move_counts if old != new} == {3}
    fractions = [
        sum(n for (_, new), n in move_counts.items() if new == s) / 40_000
        for s in range(4)
    ]
    assert fractions == pytest.approx([0.1, 0.2, 0.5, 0.2], abs=0.01)


def test_draining_shard_moves_only_its_records(spark):
    assert set(count_shard_moves(spark, [1, 1, 1], [1, 0, 1])) == {
        (0, 0),
        (1, 0),
        (1, 2),
        (2, 2),
    }


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        shard_for_key(col("id"), weights)


def test_assignments_do_not_depend_on_row_order_or_session(spark, cluster):
    rows = [*EDGE_CASE_ROWS, *((n, "copy") for n in range(200))]
    first_df, second_df = (
        assign_shards(
            make_documents_df(session, ordered_rows).withColumn("slot", lit("x")),
            "doc_id",
            [1] * 3,
        )
        for session, ordered_rows in ((spark, rows), (cluster, rows[::-1]))
    )
    assert first_df.columns == [*make_documents_df(spark, []).columns, "shard", "slot"]
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


def test_duplicate_keys_map_to_one_shard_written_as_multiple_files(cluster, tmp_path):
    docs = make_documents_df(
        cluster, [(n, "copy" if n % 3 else str(n)) for n in range(300)]
    )
    assigned_df = assign_shards(
        docs.select("doc_id", "text"), "text", [1] * 4, cells_per_shard=8
    )
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=50)
    written_df = cluster.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(collect_sorted_rows(written_df, "shard", "slot"))
    assert written_df.count() == 300
    [(shard,)] = collect_sorted_rows(
        written_df.filter("text = 'copy'").select("shard").distinct()
    )
    assert len(list(tmp_path.glob(f"shards/shard={shard}/part=*/*.parquet"))) == 5


def test_empty_corpus_returns_no_shards(spark, empty_corpus):
    assert shard_assignments(spark, empty_corpus).collect() == []
