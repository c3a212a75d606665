"""Load a folder of CSV exports into the raw table, six dimensions and the fact table."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillstar.operators.sizing import fits_broadcast
from tillstar.operators.staging import stage_as_table
from tillstar.plans.steps import new_run_id, row_counts, write_tables
from tillstar.schema import (
    DATE_TABLE,
    ENTITIES,
    FACT_TABLE,
    RAW_LAYER,
    RAW_TABLE,
    STAR_LAYER,
)
from tillstar.sources.csv_files import CsvFolder
from tillstar.sources.warehouse import Target
from tillstar.star.dimensions import build_date_dimension, build_dimension
from tillstar.star.facts import build_facts, hash_sales
from tillstar.star.raw import raw_sales

log = logging.getLogger(__name__)


def load_raw(
    landing: CsvFolder, target: Target, run_id: str | None = None
) -> DataFrame:
    """Overwrite the raw table and return it. Fail before writing if there are no CSV files."""
    log.info("Found %d CSV files below %s", landing.require_files(), landing.folder)
    builders = {RAW_TABLE: partial(raw_sales, landing)}
    return write_tables(target, RAW_LAYER, builders, run_id or new_run_id())[RAW_TABLE]


def load_star(
    landing: CsvFolder,
    target: Target,
    run_id: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite all eight tables and return their row counts.

    The CSV files are parsed once; each dimension then reads only its own columns of the raw table.
    Pass the ``run_id`` of an interrupted run to resume it.
    """
    run_id = run_id or new_run_id()
    raw_df = load_raw(landing, target, run_id)
    builders = {
        e.table: partial(build_dimension, raw_df, e, "raw_sale_key") for e in ENTITIES
    }
    builders[DATE_TABLE] = partial(build_date_dimension, raw_df)
    dimensions = write_tables(target, STAR_LAYER, builders, run_id)

    def build_fact_table() -> DataFrame:
        sales_df = hash_sales(raw_df, "raw_sale_key")
        if not all(map(fits_broadcast, dimensions.values())):
            # Stage the sales so hot key detection doesn't hash every record a second time.
            sales_df = stage_as_table(sales_df)
        return build_facts(
            sales_df, {e: dimensions[e.table] for e in ENTITIES}, loaded_at
        )

    fact_table = write_tables(
        target, STAR_LAYER, {FACT_TABLE: build_fact_table}, run_id
    )
    return row_counts({RAW_TABLE: raw_df, **dimensions, **fact_table})
