"""Predefined audit queries that run against a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.audits import feed, files, screening, star
from tillstar.marts.catalog import REVENUE_REPORTS, build_reports
from tillstar.schema import RAW_LAYER
from tillstar.sources.dataset import read_records, read_table
from tillstar.sources.warehouse import Warehouse
from tillstar.star.model import Star


def csv_file_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Check each archived CSV file for schema drift, ragged records and duplicate content."""
    return files.audit_archive(read_table(spark, dataset, "landing_files"))


def field_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile each field, counting values that are changed by cleaning or fail to parse."""
    return feed.profile_fields(read_records(spark, dataset))


def business_key_collisions(spark: SparkSession, dataset: str) -> DataFrame:
    """Find business key collisions that would merge distinct dimension members on load."""
    return feed.find_key_collisions(read_records(spark, dataset))


def spelling_variants_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Find members that would load separately but differ only in case, accents or whitespace."""
    return feed.find_spelling_variants(read_records(spark, dataset))


def late_arrival_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Break down each sale month's revenue by arrival month."""
    return feed.summarize_late_arrivals(read_records(spark, dataset))


def quarantine_bad_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Write records to the accepted or quarantine table and return the unparseable values."""
    records = read_records(spark, dataset)
    return screening.explode_failed_fields(
        screening.quarantine_records(records, Warehouse.temporary(spark))
    )


def drop_resent_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the deduplicated records and return how many times each was received."""
    deduplicated_df = screening.deduplicate_records(read_records(spark, dataset))
    stored_df = Warehouse.temporary(spark).store(
        RAW_LAYER, "unique_records", deduplicated_df
    )
    return stored_df.select("record_id", "received_at", "copies", "last_received_at")


def star_integrity_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Count facts with unresolved foreign keys and unreferenced members for each dimension."""
    return star.audit_referential_integrity(Star.at(spark, dataset))


def source_id_fragmentation(spark: SparkSession, dataset: str) -> DataFrame:
    """Find source ids whose sales are split across multiple dimension members."""
    return star.find_fragmented_source_ids(Star.at(spark, dataset))


def repeated_facts_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Find duplicate sales in the fact table and the excess revenue they add."""
    return star.find_duplicate_facts(Star.at(spark, dataset))


def sale_consistency_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Count sales per store that are inconsistent with their product's price or dates."""
    return star.audit_sale_consistency(Star.at(spark, dataset))
