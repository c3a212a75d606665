"""Catalog of the six published reports, with their build functions, schemas and sort orders."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillstar.marts.entities import (
    customer_sales,
    product_sales,
    store_sales,
    supplier_sales,
)
from tillstar.marts.months import time_sales
from tillstar.marts.quality import product_quality
from tillstar.operators.concurrency import run_concurrently
from tillstar.star.model import Star


class SchemaMismatchError(TypeError):
    """Raised when a report's columns do not match its declared schema."""


@dataclass(frozen=True, eq=False)
class Report:
    """Definition of a published report table.

    ``nullable`` lists the columns where consumers expect nulls. Missing data in the star schema
    can produce nulls in other columns too; those rows are kept and counted by
    ``audits.reports.null_violations``.
    """

    name: str
    compute: Callable[[Star], DataFrame]
    columns: dict[str, str]
    nullable: tuple[str, ...]
    sort_by: str
    revenue_column: str | None

    @property
    def member_key(self) -> str | None:
        """The dimension key that identifies a row, or ``None`` for the time report."""
        first_column = next(iter(self.columns))
        return first_column if first_column.endswith("_key") else None

    @property
    def never_null(self) -> list[str]:
        """The columns declared as non-nullable."""
        return [name for name in self.columns if name not in self.nullable]

    def checked(self, df: DataFrame) -> DataFrame:
        """Validate column names, order and types against the declared schema and return ``df``."""
        expected_dtypes = list(self.columns.items())
        if df.dtypes != expected_dtypes:
            raise SchemaMismatchError(
                f"{self.name} is declared {expected_dtypes}, but has {df.dtypes}"
            )
        return df

    def build(self, star: Star) -> DataFrame:
        return self.checked(self.compute(star))


PRODUCT_SALES = Report(
    name="report_product_sales",
    compute=product_sales,
    columns={
        "product_key": "bigint",
        "product_name": "string",
        "product_category": "string",
        "total_units_sold": "bigint",
        "total_revenue": "double",
        "order_count": "bigint",
        "sales_rank": "bigint",
        "category_revenue": "double",
        "avg_rating": "double",
        "total_reviews": "bigint",
    },
    nullable=("product_category",),
    sort_by="sales_rank",
    revenue_column="total_revenue",
)

CUSTOMER_SALES = Report(
    name="report_customer_sales",
    compute=customer_sales,
    columns={
        "customer_key": "bigint",
        "customer_full_name": "string",
        "customer_email": "string",
        "customer_country": "string",
        "total_spent": "double",
        "order_count": "bigint",
        "avg_check": "double",
        "spending_rank": "bigint",
        "country_customer_count": "bigint",
        "country_total_spent": "double",
    },
    nullable=("customer_email", "customer_country"),
    sort_by="spending_rank",
    revenue_column="total_spent",
)

TIME_SALES = Report(
    name="report_time_sales",
    compute=time_sales,
    columns={
        "year_number": "bigint",
        "month_number": "bigint",
        "month_start": "date",
        "monthly_revenue": "double",
        "yearly_revenue": "double",
        "previous_month_revenue": "double",
        "previous_year_same_month_revenue": "double",
        "avg_order_size": "double",
        "order_count": "bigint",
    },
    nullable=("previous_month_revenue", "previous_year_same_month_revenue"),
    sort_by="month_start",
    revenue_column="monthly_revenue",
)

STORE_SALES = Report(
    name="report_store_sales",
    compute=store_sales,
    columns={
        "store_key": "bigint",
        "store_name": "string",
        "store_city": "string",
        "store_country": "string",
        "total_revenue": "double",
        "order_count": "bigint",
        "avg_check": "double",
        "revenue_rank": "bigint",
        "city_revenue": "double",
        "country_revenue": "double",
    },
    nullable=("store_name", "store_city", "store_country"),
    sort_by="revenue_rank",
    revenue_column="total_revenue",
)

SUPPLIER_SALES = Report(
    name="report_supplier_sales",
    compute=supplier_sales,
    columns={
        "supplier_key": "bigint",
        "supplier_name": "string",
        "supplier_country": "string",
        "total_revenue": "double",
        "total_units_sold": "bigint",
        "avg_product_price": "double",
        "order_count": "bigint",
        "revenue_rank": "bigint",
        "supplier_country_revenue": "double",
    },
    nullable=("supplier_name", "supplier_country"),
    sort_by="revenue_rank",
    revenue_column="total_revenue",
)

PRODUCT_QUALITY = Report(
    name="report_product_quality",
    compute=product_quality,
    columns={
        "product_key": "bigint",
        "product_name": "string",
        "product_category": "string",
        "avg_rating": "double",
        "review_count": "bigint",
        "total_units_sold": "bigint",
        "highest_rating_rank": "bigint",
        "lowest_rating_rank": "bigint",
        "rating_sales_correlation": "double",
    },
    nullable=("product_category",),
    sort_by="highest_rating_rank",
    revenue_column=None,
)

REVENUE_REPORTS = (
    PRODUCT_SALES,
    CUSTOMER_SALES,
    TIME_SALES,
    STORE_SALES,
    SUPPLIER_SALES,
)
REPORTS = (*REVENUE_REPORTS, PRODUCT_QUALITY)


def build_reports(
    star: Star, reports: Iterable[Report] = REPORTS
) -> dict[Report, DataFrame]:
    """Build reports concurrently, validating each against its declared schema."""
    return run_concurrently(
        star.spark, {report: partial(report.build, star) for report in reports}
    )
