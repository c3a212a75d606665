"""Erase the personal data of long-inactive customers while preserving all sales and amounts.

The warehouse retains replaced tables, so an in-place erasure would leave the old values on disk.
Instead, the star schema is copied to a new warehouse, with customers and facts redacted before
they are written, so no file there ever contains an erased value. The owner is then responsible
for deleting the original.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, greatest, lit, when

from tillstar.operators.joins import lookup_join
from tillstar.operators.staging import stage_and_observe
from tillstar.plans.steps import write_tables
from tillstar.schema import CUSTOMER, FACT_TABLE, STAR_LAYER, STAR_TABLES
from tillstar.sources.warehouse import Warehouse
from tillstar.star.model import Star
from tillstar.star.records import with_business_keys

ACTIVE_DAYS = 730

_WRITE_LABEL = "erasure"
# Erasure flag per customer key. Written first so that a resumed run reuses the same decisions.
_ERASURE_DECISIONS_TABLE = "erased_customers"


class UsedWarehouseError(ValueError):
    """Raised when the target warehouse contains star tables not written by an erasure run."""


def inactive_customers(star: Star, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Return every ``customer_key`` in the dimension or the facts, with an ``erased`` flag.

    A key is retained if it, or any source ID on its sales, has a sale within ``active_days`` of
    the latest sale overall. If no sale has a date, all keys are retained.
    """
    accounts, metrics = stage_and_observe(
        star.sales("sale_date")
        .groupBy("customer_key", "sale_customer_id")
        .agg(F.max("sale_date").alias("own_date")),
        today=F.max("own_date"),
    )
    last_sale_by_id = accounts.groupBy("sale_customer_id").agg(
        F.max("own_date").alias("id_date")
    )
    last_sale_date = F.max(greatest("own_date", "id_date"))
    is_inactive = datediff(lit(metrics["today"]), last_sale_date) > active_days
    return (
        lookup_join(
            accounts, {"sale_customer_id": last_sale_by_id}, spread_by="customer_key"
        )
        .unionByName(
            star.dimension(CUSTOMER).select("customer_key"), allowMissingColumns=True
        )
        .groupBy("customer_key")
        .agg(coalesce(is_inactive, lit(metrics["today"] is not None)).alias("erased"))
    )


class ErasedStar:
    """A copy of a star schema in a separate warehouse, with inactive customers' data erased."""

    def __init__(self, star: Star, warehouse: Warehouse):
        self._star = star
        self._warehouse = warehouse

    def run(self) -> None:
        """Write the redacted copy. A rerun after an interruption skips completed tables."""
        tables = [self._warehouse.table(STAR_LAYER, name) for name in STAR_TABLES]
        if any(table.exists() and not table.holds(_WRITE_LABEL) for table in tables):
            raise UsedWarehouseError(f"{self._warehouse.root} already holds a star")
        decision_builders = {
            _ERASURE_DECISIONS_TABLE: partial(inactive_customers, self._star)
        }
        write_tables(self._warehouse, STAR_LAYER, decision_builders, _WRITE_LABEL)
        builders = {name: partial(self._star.table, name) for name in STAR_TABLES}
        builders |= {CUSTOMER.table: self._customers, FACT_TABLE: self._facts}
        write_tables(self._warehouse, STAR_LAYER, builders, _WRITE_LABEL)

    def report(self) -> DataFrame:
        """Return each customer key's erasure flag and attributes in the copy, with its order count
        and the number of orders that still have a customer ID."""
        copy = Star.stored_in(self._warehouse)
        counts = {
            "order_count": count("*"),
            "identified_orders": count("sale_customer_id"),
        }
        orders = copy.facts.groupBy("customer_key").agg(
            *(v.alias(k) for k, v in counts.items())
        )
        return (
            self._verdicts.join(copy.dimension(CUSTOMER), "customer_key", "left")
            .join(orders, "customer_key", "left")
            .fillna(0, list(counts))
            .select("customer_key", "erased", *CUSTOMER.attributes, *counts)
        )

    @property
    def _verdicts(self) -> DataFrame:
        return self._warehouse.table(STAR_LAYER, _ERASURE_DECISIONS_TABLE).read()

    def _blanked(self, df: DataFrame, columns: list[str]) -> DataFrame:
        redacted_columns = {name: when(~col("erased"), col(name)) for name in columns}
        flagged = lookup_join(
            df, {"customer_key": self._verdicts}, spread_by=df.columns[0]
        )
        return flagged.withColumns(redacted_columns).drop("erased")

    def _facts(self) -> DataFrame:
        return self._blanked(self._star.facts, ["sale_customer_id"])

    def _customers(self) -> DataFrame:
        customers = self._blanked(self._star.dimension(CUSTOMER), CUSTOMER.attributes)
        # Recompute the hash: the original would let anyone verify a guess at the erased values.
        has_hash = CUSTOMER.business_key in customers.columns
        return with_business_keys(customers, CUSTOMER) if has_hash else customers
