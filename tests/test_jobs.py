"""End-to-end job tests, mostly run through the CLI."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.builders import to_csv_text, records, collect_sorted_rows, write_files
from tillstar import cli
from tillstar.plans.nightly import run_id_from_listing, run_nightly
from tillstar.sources.csv_files import CsvFolder
from tillstar.sources.warehouse import Warehouse
from tillstar.star.model import Star

HEADER = [
    "id",
    "sale_date",
    "product_name",
    "store_name",
    "sale_quantity",
    "sale_total_price",
]
EXPORTS = {
    "2023/01.csv": to_csv_text(
        [
            HEADER,
            [1, "1/5/2023", "Bowl", "Paws", 1, 4.005],
            [2, "1/6/2023", "Lead", "Paws", 5, 20],
        ]
    ),
    "2023/02.csv": to_csv_text(
        [
            HEADER,
            [1, "2/5/2023", " Bowl", "Tails", 2, 8],
            [2, "soon", "Ball", "Paws", "x", "y"],
        ]
    ),
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("landing"), EXPORTS)


@pytest.fixture(scope="module")
def command(spark, tmp_path_factory):
    """Provide a CLI runner that returns the result DataFrame, or None if the command fails."""

    def run_command(*args):
        result_path = str(tmp_path_factory.mktemp("command") / "result")
        exit_code = cli.run(
            spark, cli.parse_arguments([*map(str, args), "--save", result_path])
        )
        return None if exit_code else spark.read.parquet(result_path)

    return run_command


@pytest.fixture(scope="module")
def loaded(spark, command, landing, tmp_path_factory):
    """Run load-star and publish-reports, then return the warehouse and reported row counts."""
    root = tmp_path_factory.mktemp("warehouse")
    counts_df = command("load-star", landing, root).union(
        command("publish-reports", root, root)
    )
    return Warehouse(spark, root), dict(counts_df.collect())


def test_loaded_star_matches_source_csv_sales(loaded):
    sales_df = Star.stored_in(loaded[0]).wide_sales()
    assert collect_sorted_rows(sales_df, "fact_sale_key", "date_key", *HEADER[2:]) == [
        (1, 20230105, "Bowl", "Paws", 1, 4.005),
        (2, 20230106, "Lead", "Paws", 5, 20.0),
        (3, 20230205, "Bowl", "Tails", 2, 8.0),
        (4, None, "Ball", "Paws", None, None),
    ]


def test_rerun_does_not_duplicate_rows_for_direct_parquet_readers(
    spark, landing, loaded, tmp_path
):
    root = shutil.copytree(loaded[0].root, tmp_path / "warehouse")
    run_nightly(CsvFolder(spark, landing), Warehouse(spark, root))
    for name, count in loaded[1].items():
        assert (
            sum(len(pq.read_table(f)) for f in root.glob(f"*/{name}/**/*.parquet"))
            == count
        )
    assert len(Warehouse(spark, root).retired()) == len(loaded[1])


def test_new_file_changes_nightly_run_id(spark, tmp_path):
    initial_run_id = run_id_from_listing(
        CsvFolder(spark, write_files(tmp_path, EXPORTS))
    )
    assert run_id_from_listing(CsvFolder(spark, tmp_path)) == initial_run_id
    assert (
        run_id_from_listing(
            CsvFolder(spark, write_files(tmp_path, {"late.csv": "id\n1\n"}))
        )
        != initial_run_id
    )


@pytest.mark.parametrize("job", ["load-star", "nightly"])
def test_job_fails_and_writes_nothing_without_csv_files(command, tmp_path, job):
    assert command(job, tmp_path, tmp_path / "warehouse") is None
    assert not any(tmp_path.iterdir())


def test_strict_publish_rejects_nulls_in_non_nullable_columns(
    command, loaded, tmp_path, caplog
):
    assert command("publish-reports", loaded[0].root, tmp_path, "--strict") is None
    assert "report_time_sales.month_start (1)" in caplog.text
    assert not any(tmp_path.iterdir())


def test_database_target_requires_url(command, loaded, caplog):
    assert command("transfer", loaded[0].root, "db:NOT_SET_ANYWHERE") is None
    assert "NOT_SET_ANYWHERE_URL" in caplog.text


def test_predefined_query_runs_against_warehouse(command, loaded):
    classes_df = command("query", "product_abc_classes", loaded[0].root)
    assert collect_sorted_rows(classes_df, "revenue_rank", "revenue") == [
        (1, 20.0),
        (2, 12.01),
    ]


def test_transferred_star_supports_append_and_export(spark, command, loaded, tmp_path):
    feed_dir = tmp_path / "feed"
    copy_dir = tmp_path / "copy"
    sale = {"sale_date": "2/9/2023", "product_name": "Bowl", "sale_total_price": "1"}
    records(spark, sale).write.parquet(str(feed_dir))
    command("transfer", loaded[0].root, copy_dir)
    counts = dict(command("append", feed_dir, copy_dir).collect())
    assert (counts["fact_sales"], counts["dim_product"], counts["dim_date"]) == (
        5,
        3,
        4,
    )
    totals_df = command("export", copy_dir, tmp_path / "export")
    assert collect_sorted_rows(totals_df, "month_number", "revenue") == [
        (None, None),
        (1, 24.01),
        (2, 9.0),
    ]


def test_stream_command_ingests_all_available_files(command, landing, tmp_path):
    ingested_df = command("stream", "csv_ingest", landing, tmp_path)
    expected = [(path, record_number) for path in EXPORTS for record_number in (1, 2)]
    assert collect_sorted_rows(ingested_df, "file_path", "record_number") == expected
