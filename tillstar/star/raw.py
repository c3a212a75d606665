"""Build the raw table: all records from the CSV exports, as 50 cleaned string fields."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    get,
    lit,
    transform,
    try_element_at,
    zip_with,
)

from tillstar.functions.csv_text import split_values, undouble_quotes
from tillstar.functions.text import clean
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import with_running_totals
from tillstar.operators.staging import stage_as_table
from tillstar.schema import FIELD_NAMES, HEADER_ALIASES
from tillstar.sources.csv_files import CsvFolder
from tillstar.star.records import all_field_names


def normalize_column_names(header: Column) -> Column:
    """Replace aliases in a header with their canonical field names."""
    aliases = create_map(
        *(lit(name) for pair in HEADER_ALIASES.items() for name in pair)
    )
    return transform(header, lambda name: coalesce(try_element_at(aliases, name), name))


def _transform_fields(
    shared_expr: Column, items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(shared_expr, item)`` for the 50 items. A plain ``transform``
    would re-evaluate ``shared_expr`` for every item."""
    return zip_with(array_repeat(shared_expr, len(FIELD_NAMES)), items, func)


def _field_indices(header: Column) -> Column:
    """Return the header index of each of the 50 fields, or -1 for a missing field."""
    return _transform_fields(
        normalize_column_names(header),
        all_field_names(),
        lambda names, field: (array_position(names, field) - 1).cast("int"),
    )


def read_sales_files(folder: CsvFolder) -> DataFrame:
    """Read each record's ``file_path``, ``record_number`` and 50 cleaned fields.

    Values are mapped to fields using each file's own header. Fields missing from the header or
    from a short record are null; unknown columns and extra values are dropped.
    """
    field_values = _transform_fields(
        split_values("record"),
        col("header"),
        lambda values, index: clean(undouble_quotes(get(values, index))),
    )
    exprs = [f"get(bound, {index}) AS {name}" for index, name in enumerate(FIELD_NAMES)]
    records = folder.records(_field_indices).filter("record_number > 0")
    return records.withColumn("bound", field_values).selectExpr(
        "file_path", "record_number", *exprs
    )


def raw_sales(folder: CsvFolder) -> DataFrame:
    """Build the raw table, with a 1-based ``raw_sale_key`` ordered by file path and record number.

    The files are parsed once, into a staged table. Only their record counts are sorted; the
    records themselves are not shuffled, as long as the list of files can be broadcast.
    """
    sales = stage_as_table(read_sales_files(folder))
    record_counts = sales.groupBy("file_path").agg(
        F.max("record_number").alias("record_count")
    )
    running_totals = with_running_totals(
        record_counts, ["file_path"], through=col("record_count")
    )
    offsets = running_totals.selectExpr(
        "file_path", "through - record_count AS earlier_records"
    )
    joined = lookup_join(sales, {"file_path": offsets}, spread_by="record_number")
    return joined.selectExpr(
        "earlier_records + record_number AS raw_sale_key", *FIELD_NAMES
    )
