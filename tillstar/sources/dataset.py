"""Read a *dataset*: a folder with one ``<table>.parquet`` per input table.

A dataset may contain ``landing_files`` (archived exports, one file per row), ``sale_records`` (the
record feed) and ``dwh_*`` (an extract of an existing star schema). It is the input to the
predefined queries in each package's ``queries`` module. Queries that need only the star schema
also accept a warehouse root instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.filesystem import literal_path
from tillstar.schema import ENTITIES, MEASURES, RECORD_DDL, SOURCE_IDS, typed_ddl

_FACT_KEYS = (
    "fact_sale_key",
    "raw_sale_key",
    *SOURCE_IDS,
    *(entity.key for entity in ENTITIES),
    "date_key",
)

TABLE_DDL = {
    "landing_files": "file_path string, modified_at timestamp, content string",
    "sale_records": RECORD_DDL,
    "dwh_fact": ", ".join(f"{key} bigint" for key in _FACT_KEYS)
    + f", {typed_ddl(MEASURES)}, loaded_at timestamp",
    "dwh_date": "date_key bigint, sale_date date, day_of_month int, month_number int, "
    "month_name string, quarter_number int, year_number int, week_of_year int",
    **{
        f"dwh_{entity.name}": f"{entity.key} bigint, {typed_ddl(entity.attributes)}"
        for entity in ENTITIES
    },
}


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(TABLE_DDL[name]).parquet(
        literal_path(f"{dataset}/{name}.parquet")
    )


def read_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the record feed: ``record_id``, ``received_at`` and the 50 fields as raw strings."""
    return read_table(spark, dataset, "sale_records")
