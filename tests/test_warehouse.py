"""Tests for Parquet tables with atomic writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, collect_sorted_rows
from tillstar.filesystem import literal_path
from tillstar.sources.warehouse import KeyedTable, MissingTableError, Table, Warehouse


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware[house]").table("layer", "numbers")


def read_table_directly(table):
    """Read the table directory as plain Parquet, like an external reader unaware of its layout."""
    return table.spark.read.parquet(literal_path(table.location)).select("id")


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    table.replace(spark.range(2))
    table.append(spark.range(5, 6), "more")
    original = table.read()
    table.replace(original.withColumn("id", col("id") * 10), "scaled")

    assert collect_sorted_rows(Table(spark, table.location).read()) == [
        (0,),
        (10,),
        (50,),
    ]
    assert collect_sorted_rows(read_table_directly(table)) == [(0,), (10,), (50,)]
    assert collect_sorted_rows(
        spark.read.parquet(*map(literal_path, table.retired()))
    ) == [(0,), (1,), (5,)]
    assert table.holds("scaled") and not table.holds("more")
    assert [Path(write_dir).name for write_dir in table.retired()] == [
        "write=00000001-full-load",
        "write=00000002-delta-more",
    ]


def test_uncommitted_write_is_ignored(spark, table):
    table.replace(spark.range(1))
    spark.range(7).write.parquet(f"{table.location}/write=00000002-full-cut-short")
    Path(table.location, "write=00000002-full-cut-short", "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert not table.holds("cut-short")

    table.replace(spark.range(2), "cut-short")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_table_directly(table))
        == [(0,), (1,)]
    )


def test_resume_retires_writes_superseded_by_committed_write(spark, table):
    table.replace(spark.range(5, 6))
    spark.range(1).write.parquet(f"{table.location}/write=00000002-full-stopped")
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert table.resume("stopped") and not table.resume("another")
    assert collect_sorted_rows(read_table_directly(table)) == [(0,)]


def test_invalid_label_and_missing_table_raise_errors(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")
    with pytest.raises(MissingTableError):
        table.read()


def test_max_key_lookup_skips_empty_writes(spark, table):
    assert table.highest("id") is None
    table.append(spark.range(4), "some")
    table.append(spark.range(0), "none")
    assert table.highest("id") == 3


def test_upserts_replace_all_rows_of_a_key_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    batches = [
        [(None, "a"), (1, "a"), (1, "b"), (2, "a")],
        [(None, "c"), (1, "c")],
        [(3, "d")],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(make_df(spark, "key int, value string", rows), f"batch{batch_id}")
    assert [write.label for write in table.current_writes()] == ["batch2"]
    assert collect_sorted_rows(table.read()) == [
        (None, "c"),
        (1, "c"),
        (2, "a"),
        (3, "d"),
    ]
