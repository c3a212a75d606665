"""Export denormalized sales partitioned by month, so months can be read or rewritten separately."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from tillstar.filesystem import (
    TemporaryFolder,
    literal_path,
    make_folder,
    list_matching_paths,
    move,
)
from tillstar.functions.money import exact_sum, to_amount
from tillstar.operators.joins import salted_key_hash, left_join, partitioned_lookup_join
from tillstar.operators.staging import stage_and_observe
from tillstar.sources.warehouse import RETIRED_SUFFIX, MissingTableError
from tillstar.star.model import DATE_ATTRIBUTES, WIDE_ATTRIBUTES, WIDE_ENTITIES, Star

MONTH_COLUMNS = ("year_number", "month_number")

# Spark's partition folder name for null values, used here for sales without a date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Small enough for a task to sort the fully denormalized rows in memory.
_SALES_PER_FILE = 400_000


def _in_month(year: int | None, month: int | None) -> Column:
    return col("year_number").eqNullSafe(year) & col("month_number").eqNullSafe(month)


def _with_month_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(MONTH_COLUMNS, (F.year("sale_date"), F.month("sale_date"))))
    )


def _denormalize_by_month(star: Star, sales: DataFrame) -> DataFrame:
    """Join dated facts to the remaining dimensions and repartition each month into a few files.

    Facts are shuffled to their writer task while still narrow and are joined there. Large months
    are split by product, so each product's attributes are shuffled only once per month.
    """
    # One row per month, with its file count and last file index.
    months, metrics = stage_and_observe(
        sales.groupBy(*MONTH_COLUMNS)
        .agg(ceil(count(lit(1)) / _SALES_PER_FILE).alias("files"))
        .withColumn(
            "last_file", F.sum("files").over(Window.orderBy(*MONTH_COLUMNS)) - 1
        ),
        files=F.sum("files"),
    )
    file_offset = pmod(
        salted_key_hash(sales, "product_key", "fact_sale_key"), col("files")
    )
    return partitioned_lookup_join(
        left_join(sales, broadcast(months), MONTH_COLUMNS, match_nulls=True),
        {e.key: star.dimension(e).select(e.key, *e.attributes) for e in WIDE_ENTITIES},
        part=col("last_file") - file_offset,
        part_count=metrics["files"] or 1,
    ).selectExpr(*star.facts.columns, *WIDE_ATTRIBUTES)


class MonthlyExport:
    """A sales export partitioned by ``year_number`` and ``month_number``, readable by any Parquet
    reader. Both partition values are None for sales without a date.

    Partitions are written to a staging folder and swapped in one at a time; replaced partitions
    are kept in ``<location>.retired``. Rows are never duplicated, but an interrupted swap can
    leave a month missing until it is rewritten.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._written_schema: StructType | None = None

    def write_all(self, star: Star) -> None:
        """Overwrite all monthly partitions."""
        sales = _denormalize_by_month(
            star, _with_month_columns(star.sales(*DATE_ATTRIBUTES))
        )
        self._swap_in(sales, set(self._months_in(self.location)))

    def rewrite_month(self, star: Star, year: int | None, month: int | None) -> None:
        """Overwrite one month from the star schema, leaving other partitions untouched."""
        sales = _with_month_columns(star.sales(*DATE_ATTRIBUTES)).filter(
            _in_month(year, month)
        )
        if year is not None:
            # A date key range is pushed down to the fact scan, unlike a filter on the joined month.
            dates = _with_month_columns(star.dates).filter(_in_month(year, month))
            min_key, max_key = dates.agg(F.min("date_key"), F.max("date_key")).first()
            sales = sales.filter(col("date_key").between(min_key, max_key))
        values = (
            _NULL_PARTITION if value is None else value for value in (year, month)
        )
        partition_path = "/".join(
            f"{name}={value}" for name, value in zip(MONTH_COLUMNS, values)
        )
        self._swap_in(_denormalize_by_month(star, sales), {partition_path})

    def read(self) -> DataFrame:
        """Read all months. Filters on year and month use partition pruning."""
        schema = self._written_schema or self._stored_schema()
        return self.spark.read.schema(schema).parquet(literal_path(self.location))

    def read_month(self, year: int | None, month: int | None) -> DataFrame:
        """Read one month's sales, scanning only its partition."""
        return self.read().filter(_in_month(year, month))

    def totals(self) -> DataFrame:
        """Return orders, units and revenue per partition, for reconciliation with the source."""
        return (
            self.read()
            .groupBy(*MONTH_COLUMNS)
            .agg(
                count(lit(1)).alias("order_count"),
                F.sum("sale_quantity").alias("total_units_sold"),
                to_amount(exact_sum("sale_total_price")).alias("revenue"),
            )
        )

    def _months_in(self, root: str) -> list[str]:
        partition_paths = list_matching_paths(
            self.spark, root, "year_number=*/month_number=*"
        )
        return ["/".join(path.split("/")[-2:]) for path in partition_paths]

    def _swap_in(self, sales: DataFrame, stale_months: set[str]) -> None:
        """Stage and swap in new partitions. Retire ``stale_months`` even if they have no sales."""
        staging = TemporaryFolder(self.spark, self.location + ".incoming", "write")
        retired_path = (
            f"{self.location}{RETIRED_SUFFIX}/{staging.location.rpartition('/')[2]}"
        )
        try:
            sales.write.mode("append").partitionBy(*MONTH_COLUMNS).parquet(
                staging.location
            )
            make_folder(self.spark, self.location)
            old, new = (
                set(self._months_in(root)) for root in (self.location, staging.location)
            )
            for month in sorted(stale_months | new):
                if month in old:
                    move(
                        self.spark,
                        f"{self.location}/{month}",
                        f"{retired_path}/{month}",
                    )
                if month in new:
                    move(
                        self.spark,
                        f"{staging.location}/{month}",
                        f"{self.location}/{month}",
                    )
        finally:
            staging.remove()
        self._written_schema = sales.schema

    def _stored_schema(self) -> StructType:
        """Read the schema from one month, as Spark cannot infer types for null partition values."""
        months = self._months_in(self.location)
        if not months:
            raise MissingTableError(f"No exported month at {self.location}")
        schema = self.spark.read.parquet(
            literal_path(f"{self.location}/{months[0]}")
        ).schema
        return StructType(
            [*schema, *(StructField(name, IntegerType()) for name in MONTH_COLUMNS)]
        )
