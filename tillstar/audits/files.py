"""Pre-load audits of CSV files: schema drift, ragged records, and empty or duplicate files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    count_if,
    lit,
    nullif,
    sha2,
    size,
    struct,
    when,
)

from tillstar.functions.csv_text import split_values
from tillstar.operators.frames import repartition_small_input
from tillstar.operators.joins import with_group_totals
from tillstar.operators.staging import stage
from tillstar.schema import FIELD_NAMES
from tillstar.sources.csv_files import CsvFolder, records_from_texts
from tillstar.star.raw import normalize_column_names
from tillstar.star.records import all_field_names

_EMPTY_FILE_DEFAULTS = {
    "record_count": 0,
    "missing_fields": len(FIELD_NAMES),
    "extra_fields": 0,
    "short_records": 0,
    "long_records": 0,
}


def _header_stats(header: Column) -> Column:
    actual = normalize_column_names(header)
    expected = all_field_names()
    return struct(
        size(header).alias("width"),
        size(array_except(expected, actual)).alias("missing"),
        size(F.filter(actual, lambda name: ~array_contains(expected, name))).alias(
            "extra"
        ),
    )


def _build_file_audit(digests: DataFrame, records: DataFrame) -> DataFrame:
    column_count_diff = size(split_values("record")) - col("header.width")
    file_stats = (
        records.withColumn("surplus", column_count_diff)
        .groupBy("file_path")
        .agg(
            F.max("record_number").alias("record_count"),
            F.max("header.missing").alias("missing_fields"),
            F.max("header.extra").alias("extra_fields"),
            count_if(col("surplus") < 0).alias("short_records"),
            count_if(col("surplus") > 0).alias("long_records"),
        )
    )
    files = with_group_totals(
        stage(digests), "digest", "file_path", first=F.min("file_path")
    )
    is_duplicate = col("digest").isNotNull() & (col("first") != col("file_path"))
    return (
        files.join(file_stats, "file_path", "left")
        .fillna(_EMPTY_FILE_DEFAULTS)
        .select(
            "file_path",
            *_EMPTY_FILE_DEFAULTS,
            when(is_duplicate, col("first")).alias("copy_of")
        )
    )


def audit_folder(folder: CsvFolder) -> DataFrame:
    """Return one audit row per CSV file in a landing folder.

    Counts the file's records, missing and extra header fields, and records with fewer or more
    values than the header. ``copy_of`` names the first file with identical content.
    """
    folder.require_files()
    file_paths = folder.files.select("file_path")
    return _build_file_audit(
        file_paths.join(folder.digests(), "file_path", "left"),
        folder.records(_header_stats),
    )


def audit_archive(files: DataFrame) -> DataFrame:
    """Run the ``audit_folder`` checks on files archived as (``file_path``, ``content``) rows."""
    csv_files = files.filter(col("file_path").rlike(r"(?i)\.csv\z"))
    digest = sha2(nullif("content", lit("")), 256).alias("digest")
    records = records_from_texts(repartition_small_input(csv_files), _header_stats)
    return _build_file_audit(csv_files.select("file_path", digest), records)
