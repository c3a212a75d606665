"""Tests for the streaming jobs. Input arrives incrementally, and failures are injected after a
micro-batch is written but before Spark commits it, so the batch is replayed on restart.
"""

import os

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_df,
    records,
    collect_sorted_rows,
    stopped_at,
    write_files,
)
from tillstar.schema import PRODUCT, STORE
from tillstar.sources.warehouse import Warehouse
from tillstar.star.facts import truncate_hashes
from tillstar.streaming.csv_ingest import CsvIngest


def make_sale(sale_date, amount, **fields):
    return {"sale_date": sale_date, "sale_total_price": amount, **fields}


def test_csv_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    def run_ingest():
        return CsvIngest(Warehouse(spark, tmp_path), files_per_batch=1).catch_up(
            landing_dir
        )

    landing_dir = write_files(
        tmp_path / "in [box]", {"a.csv": "id\n1\n\n2\n", "empty.csv": ""}
    )
    run_ingest()
    write_files(
        tmp_path / "in [box]", {"old [1]/b c.CSV": "x,id\n,3\n", "d.csv.tmp": "id\n9\n"}
    )
    os.utime(f"{landing_dir}/old [1]/b c.CSV", (1e8, 1e8))
    with stopped_at("landed_sales", after_writing=True):
        run_ingest()
    assert collect_sorted_rows(
        run_ingest(), "file_path", "record_number", "source_row_id"
    ) == [
        ("a.csv", 1, "1"),
        ("a.csv", 2, "2"),
        ("old [1]/b c.CSV", 1, "3"),
    ]


@pytest.mark.parametrize("stop_after", ["landed_files", "landed_sales"])
def test_hidden_files_are_ingested_exactly_once_across_restart(
    spark, tmp_path, stop_after
):
    def run_ingest():
        return CsvIngest(Warehouse(spark, tmp_path), files_per_batch=3).catch_up(
            tmp_path / "in"
        )

    assert run_ingest().collect() == []
    names = [".c.csv", "_b.csv", "_in/d.csv", "a.csv"]
    write_files(tmp_path / "in", dict.fromkeys(names, "id\n1\n"))
    with stopped_at(stop_after, after_writing=True):
        run_ingest()
    assert collect_sorted_rows(run_ingest(), "file_path") == [(name,) for name in names]


def test_running_stream_ingests_new_files(spark, tmp_path):
    job = CsvIngest(Warehouse(spark, tmp_path))
    query = job.start(str(tmp_path / "in"), "1 second")
    try:
        for batch_id in (1, 2):
            write_files(tmp_path / "in", {"upload.tmp": f"id\n{batch_id}\n"})
            (tmp_path / "in/upload.tmp").rename(tmp_path / f"in/{batch_id}.csv")
            assert any(
                query.awaitTermination(0.2) or job.table.holds(f"csv_ingest.{batch_id}")
                for _ in range(600)
            )
    finally:
        query.stop()
    assert collect_sorted_rows(job.read(), "source_row_id") == [("1",), ("2",)]


def test_hashes_are_truncated_only_when_prefixes_are_unique(spark):
    # Synthetic hashes, two of which share a prefix.
    low = "0" * 64
    colliding = "0" * 63 + "1"
    high = "f" * 64
    dimensions = {
        PRODUCT: make_df(
            spark, "product_bk string, product_key bigint", [(low, 1), (high, 2)]
        ),
        STORE: make_df(
            spark, "store_bk string, store_key bigint", [(low, 1), (colliding, 2)]
        ),
    }
    sales = make_df(spark, "product_bk string, store_bk string", [(high, colliding)])
    sales, key_lookups = truncate_hashes(sales, dimensions)
    assert collect_sorted_rows(sales) == [(2**60 - 1, colliding)]
    assert collect_sorted_rows(key_lookups[PRODUCT]) == [(0, 1), (2**60 - 1, 2)]
    assert collect_sorted_rows(key_lookups[STORE]) == [(low, 1), (colliding, 2)]
