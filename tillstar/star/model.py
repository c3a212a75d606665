"""Read access to a stored star schema for reports and analyses."""

from collections.abc import Callable
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillstar.filesystem import exists
from tillstar.operators.frames import repartition_small_input
from tillstar.operators.joins import JoinKey, lookup_join
from tillstar.operators.sizing import SizedTable, stage_and_size
from tillstar.schema import (
    CUSTOMER,
    DATE_TABLE,
    ENTITIES,
    FACT_TABLE,
    PRODUCT,
    STAR_LAYER,
    STAR_TABLES,
    STORE,
    SUPPLIER,
    Entity,
)
from tillstar.sources.dataset import read_table
from tillstar.sources.warehouse import Target, Warehouse

DATE_ATTRIBUTES = (
    "sale_date",
    "day_of_month",
    "month_number",
    "month_name",
    "quarter_number",
    "year_number",
    "week_of_year",
)

# Dimensions denormalized into the wide sales table. The seller is excluded.
WIDE_ENTITIES = (CUSTOMER, PRODUCT, STORE, SUPPLIER)
WIDE_ATTRIBUTES = (
    *DATE_ATTRIBUTES,
    *(name for e in WIDE_ENTITIES for name in e.attributes),
)

# Maps each attribute to its dimension table and join key.
_DIMENSION_BY_ATTRIBUTE = {
    **{name: (DATE_TABLE, "date_key") for name in DATE_ATTRIBUTES},
    **{
        name: (entity.table, entity.key)
        for entity in ENTITIES
        for name in entity.attributes
    },
}

_DATASET_NAMES = {
    FACT_TABLE: "dwh_fact",
    DATE_TABLE: "dwh_date",
    **{entity.table: f"dwh_{entity.name}" for entity in ENTITIES},
}


class UnfinishedLoadError(RuntimeError):
    """A rebuild replaced only some of the star's tables, leaving their keys inconsistent."""


def require_finished_load(warehouse: Warehouse) -> None:
    """Raise unless all star tables come from the same full load, or none comes from a full load."""
    load_labels = set()
    for name in STAR_TABLES:
        writes = warehouse.table(STAR_LAYER, name).current_writes()
        load_labels.add(
            writes[0].label if writes and writes[0].kind == "full" else None
        )
    if len(load_labels) > 1:
        raise UnfinishedLoadError(
            f"Finish the load of the star in {warehouse.root} first"
        )


class Star:
    """The fact table and six dimensions. Tables are opened lazily on first access."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(open_table)
        self._staged = cache(lambda compute: stage_and_size(compute(self)))
        self._staging = Lock()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Star":
        """Open the star at ``path``, from either a warehouse or a dataset's ``dwh_*`` tables."""
        if exists(spark, f"{path}/{STAR_LAYER}"):
            return cls.stored_in(Warehouse(spark, path))
        return cls(spark, lambda name: read_table(spark, path, _DATASET_NAMES[name]))

    @classmethod
    def stored_in(cls, target: Target) -> "Star":
        """Open a star that was loaded into a warehouse or database."""
        if isinstance(target, Warehouse):
            require_finished_load(target)
        return cls(target.spark, lambda name: target.table(STAR_LAYER, name).read())

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def dates(self) -> DataFrame:
        return self.table(DATE_TABLE)

    def dimension(self, entity: Entity) -> DataFrame:
        return self.table(entity.table)

    def staged(self, compute: Callable[["Star"], DataFrame]) -> SizedTable:
        """Return the staged result of ``compute(star)``, computed once and shared by reports."""
        with self._staging:
            return self._staged(compute)

    def describe(
        self, df: DataFrame, *attributes: str, spread_by: JoinKey | None = None
    ) -> DataFrame:
        """Left join dimension attributes onto ``df`` by foreign key; unmatched keys yield nulls.

        Only the dimensions that provide the attributes are joined. If the join keys may be skewed,
        pass columns that distinguish the rows as ``spread_by`` so that hot keys can be salted.
        """
        attributes_by_dim: dict[tuple[str, str], list[str]] = {}
        for name in attributes:
            attributes_by_dim.setdefault(_DIMENSION_BY_ATTRIBUTE[name], []).append(name)
        lookups = {
            key: self.table(table).select(key, *names)
            for (table, key), names in attributes_by_dim.items()
        }
        if spread_by:
            return lookup_join(df, lookups, spread_by)
        for key, table in lookups.items():
            df = df.join(table, key, "left")
        return df

    def sales(self, *attributes: str) -> DataFrame:
        """Return all facts joined with the given dimension attributes."""
        return self.describe(self.facts, *attributes, spread_by="fact_sale_key")

    def dated_sales(self, *attributes: str) -> DataFrame:
        """Return facts matching the date dimension, with ``sale_date`` and the given attributes."""
        return self.sales("sale_date", *attributes).filter(isnotnull("sale_date"))

    def wide_sales(self) -> DataFrame:
        """Return all facts with every date, customer, product, store and supplier attribute."""
        return self.describe(
            repartition_small_input(self.facts),
            *WIDE_ATTRIBUTES,
            spread_by="fact_sale_key",
        )
