"""Nightly pipeline from CSV exports to the star schema and reports, resumable at any table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, min_by, xxhash64

from tillstar.functions.money import sum_rounded_amounts, to_amount
from tillstar.marts.catalog import Report
from tillstar.operators.frames import union_all
from tillstar.plans.report_marts import publish_reports, stored_reports
from tillstar.plans.star_load import load_star
from tillstar.sources.csv_files import CsvFolder
from tillstar.sources.warehouse import Warehouse
from tillstar.star.model import Star


def run_id_from_listing(landing: CsvFolder) -> str:
    """Derive a run ID that stays the same until a file is added, removed or modified."""
    landing.require_files()
    listing_hash = bit_xor(xxhash64(lit(landing.folder), *landing.files.columns))
    file_count, digest = landing.files.agg(count(lit(1)), F.hex(listing_hash)).first()
    return f"files{file_count}.{digest}"


def summarise_reports(reports: Mapping[Report, DataFrame]) -> DataFrame:
    """Return each report's row count, total orders, total revenue and top-ranked key."""

    def build_summary(report: Report, df: DataFrame) -> DataFrame:
        order_count = revenue = top_key = lit(None)
        if report.revenue_column:
            order_count = F.sum("order_count")
            revenue = to_amount(sum_rounded_amounts(report.revenue_column))
        if report.member_key:
            top_key = min_by(report.member_key, report.sort_by)
        return df.agg(
            lit(report.name).alias("table_name"),
            count(lit(1)).alias("row_count"),
            order_count.cast("long").alias("order_count"),
            revenue.cast("double").alias("revenue"),
            top_key.cast("long").alias("leading_key"),
        )

    return union_all(build_summary(report, df) for report, df in reports.items())


def run_nightly(
    landing: CsvFolder, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Write the raw, star and report layers, and return a summary of the stored reports.

    By default the run ID is derived from the input files. Restarting an interrupted run skips
    completed tables; if the files have changed, all tables are rebuilt so that they reflect the
    same input. A new ``run_id`` forces a rebuild.
    """
    run_id = run_id or run_id_from_listing(landing)
    load_star(landing, warehouse, run_id)
    publish_reports(Star.stored_in(warehouse), warehouse, run_id)
    return summarise_reports(stored_reports(warehouse))
