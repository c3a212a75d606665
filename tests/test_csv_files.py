"""Test reading CSV exports from nested directories. The dirty values are synthetic."""

import csv
from random import Random

import pytest

from tests.builders import to_csv_text, collect_sorted_rows, write_files
from tillstar.audits.files import audit_folder
from tillstar.schema import FIELD_NAMES
from tillstar.sources import file_tree
from tillstar.sources.csv_files import CsvFolder, NoCsvFilesError
from tillstar.star.raw import raw_sales, read_sales_files

COLUMNS = ("source_row_id", "store_name", "store_city")

FILES = {
    "B.CSV": "store_city,note,id\r\nOslo,x,1\r\n\r\n  Rome  ,y,2",
    "_staging/a.csv": "id\n3\n",
    "_x.csv": "id\n4\n",
    "a b/[1] 100%+{x}.csv": '\N{BYTE ORDER MARK}"id",store_name\n5,"a ""b"", c\r\n\nd\\"\n',
    "a b/copy.csv": 'id,store_name,store_city\n6\n7,\tx ,"",surplus\n,,\n',
    "a b/ragged.csv": 'id,store_name,store_city\n6\n7,\tx ,"",surplus\n,,\n',
    "empty.csv": "",
    "header.csv": "id,store_name\n",
    "inch.csv": 'id,store_name\n8,6" bowl\n9,plain\n',
    "notes.txt": "id\n98\n",
    "upload.csv.tmp": "id\n99\n",
}


@pytest.fixture(params=["whole files", "in blocks"])
def open_folder(request, spark):
    """Return a CsvFolder factory that reads each file in one task or splits it into small blocks."""
    if request.param == "whole files":
        return lambda folder, block_bytes: CsvFolder(spark, folder)

    def open_in_blocks(folder, block_bytes):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        return CsvFolder(session, folder, whole_file_bytes=10)

    return open_in_blocks


def test_maps_columns_by_file_header_and_numbers_rows_in_path_order(
    open_folder, tmp_path
):
    raw_df = raw_sales(open_folder(write_files(tmp_path / "in [box]", FILES), 24))
    ragged_rows = [("6", None, None), ("7", "\tx", None), (None, None, None)]
    expected = [
        ("1", None, "Oslo"),
        ("2", None, "Rome"),
        ("3", None, None),
        ("4", None, None),
        ("5", 'a "b", c\r\n\nd\\', None),
        *ragged_rows,
        *ragged_rows,
        ("8", '6" bowl', None),
        ("9", "plain", None),
    ]
    assert raw_df.dtypes == [
        ("raw_sale_key", "bigint"),
        *((name, "string") for name in FIELD_NAMES),
    ]
    assert collect_sorted_rows(raw_df, "raw_sale_key", *COLUMNS) == [
        (n, *r) for n, r in enumerate(expected, 1)
    ]


def test_csv_writer_output_round_trips(open_folder, tmp_path):
    random = Random(1)
    fragments = ['"', '""', ",", "\n", "\r\n", "\\", " ", "a", "猫"]
    rows = [
        ["".join(random.choices(fragments, k=random.randrange(6))) for _ in COLUMNS]
        for _ in range(300)
    ]
    rows.append(["long", 'a "line",\n' * 400, "x" * 3000])
    files = {
        "lf.csv": to_csv_text([COLUMNS, *rows], lineterminator="\n"),
        "quoted.csv": to_csv_text([COLUMNS, *rows], quoting=csv.QUOTE_ALL),
    }
    result = read_sales_files(open_folder(write_files(tmp_path, files), 1000))
    assert collect_sorted_rows(result, "file_path", "record_number", *COLUMNS) == [
        (name, number, *(value.strip(" ") or None for value in row))
        for name in files
        for number, row in enumerate(rows, 1)
    ]


def test_audit_reports_header_mismatches_ragged_records_and_duplicate_files(
    open_folder, tmp_path
):
    assert collect_sorted_rows(
        audit_folder(open_folder(write_files(tmp_path, FILES), 100))
    ) == [
        ("B.CSV", 2, 48, 1, 0, 0, None),
        ("_staging/a.csv", 1, 49, 0, 0, 0, None),
        ("_x.csv", 1, 49, 0, 0, 0, None),
        ("a b/[1] 100%+{x}.csv", 1, 48, 0, 0, 0, None),
        ("a b/copy.csv", 3, 47, 0, 1, 1, None),
        ("a b/ragged.csv", 3, 47, 0, 1, 1, "a b/copy.csv"),
        ("empty.csv", 0, 50, 0, 0, 0, None),
        ("header.csv", 0, 48, 0, 0, 0, None),
        ("inch.csv", 2, 48, 0, 0, 0, None),
    ]


def test_raises_when_folder_has_no_csv_files(spark, tmp_path):
    for folder in (
        write_files(tmp_path, {"notes.txt": "id\n1\n"}),
        tmp_path / "absent",
    ):
        with pytest.raises(NoCsvFilesError):
            CsvFolder(spark, folder).require_files()


@pytest.mark.parametrize("folders_per_task", [1, 500])
def test_loads_files_with_special_names_exactly_once(
    open_folder, tmp_path, monkeypatch, folders_per_task
):
    monkeypatch.setattr(file_tree, "_FOLDERS_PER_TASK", folders_per_task)
    names = [
        ".c.csv",
        "_day=5.csv",
        "_in/.x=1/_d.csv",
        "a.csv/10:30.csv",
        "sales T10:30.csv",
    ]
    files = {
        name: f"id\n{number}\n"
        for number, name in enumerate([*names, "log 10:30.txt"], 1)
    }
    raw_df = raw_sales(open_folder(write_files(tmp_path, files), 24))
    assert collect_sorted_rows(raw_df, "raw_sale_key", "source_row_id") == [
        (n, str(n)) for n in range(1, 6)
    ]


def test_record_numbering_does_not_reread_files(open_folder, tmp_path):
    raw_df = raw_sales(
        open_folder(write_files(tmp_path, {"a.csv": "id\nfirst read\n"}), 24)
    )
    write_files(tmp_path, {"a.csv": "id\nlater read\n"})
    assert collect_sorted_rows(raw_df, "source_row_id") == [("first read",)]


def test_only_byte_identical_files_are_duplicates(open_folder, tmp_path):
    text = "id\n" + "12345\n" * 20
    contents = [text, text.replace("\n", "\r\n"), f"{text}\n", text]
    files = {f"{name}.csv": content for name, content in zip("abcd", contents)}
    audit_df = audit_folder(open_folder(write_files(tmp_path, files), 24))
    assert [
        row[1] for row in collect_sorted_rows(audit_df, "file_path", "copy_of")
    ] == [None, None, None, "a.csv"]
