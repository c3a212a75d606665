"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on summation order, so a total near a half cent could round
differently between runs and change a ranking. Money therefore has three representations:

* a *total* is an exact decimal sum of amounts, each cast to six decimal places;
* *cents* are a total rounded once (half away from zero) and stored as an integer;
* an *amount* is a double, as stored in fact tables and published in reports.

NaN, infinities and amounts of 10^12 or more are treated as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

_LOW_BITS = 20
_TOTAL_TYPE = "decimal(28,6)"


def to_decimal(amount_col: str) -> Column:
    """Cast an amount column to a decimal with six decimal places."""
    return expr(f"try_cast({amount_col} AS decimal(18,6))")


def _micros_sql(amount_col: str) -> str:
    # Casting a double to decimal goes through a string, which is slow. Skip the cast for typical
    # amounts, which round-trip through a scaled integer without loss.
    scaled = f"rint({amount_col} * 1e6)"
    return f"""if(
        abs({amount_col}) < 1e9 AND {scaled} / 1e6 = {amount_col},
        bigint({scaled}),
        bigint(try_cast({amount_col} AS decimal(18,6)) * 1000000)
    )"""


def to_micros(amount_col: str) -> Column:
    """Return ``to_decimal(amount_col)`` as an integer number of micros (millionths)."""
    return expr(_micros_sql(amount_col))


def exact_sum(amount_col: str) -> Column:
    """Aggregate an amount column into an exact total, or null if there are no amounts.

    The high and low bits of the micros are summed separately. Two 64-bit sums are several times
    faster than one decimal sum and, unlike one 64-bit sum, handle 8 * 10^12 rows without overflow.
    """
    micros = _micros_sql(amount_col)
    radix = 2**_LOW_BITS
    high_sum = f"CAST(sum(shiftright({micros}, {_LOW_BITS})) AS decimal(19,0))"
    low_sum = f"sum({micros} & {radix - 1})"
    return expr(f"CAST(({high_sum} * {radix} + {low_sum}) * 0.000001 AS {_TOTAL_TYPE})")


def to_cents(total: Column | str) -> Column:
    """Round a total to integer cents, which can be compared and summed exactly."""
    return (F.round(total, 2) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an amount."""
    return try_divide(cents, lit(100))


def to_amount(total: Column | str) -> Column:
    """Round a total to two decimal places and cast it to double for reporting."""
    return F.round(total, 2).cast("double")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null, such as the result of an empty sum, with 0."""
    return coalesce(value, lit(0))


def mean_amount(total_col: str, count_col: str) -> Column:
    """Return the mean of a total over a count, rounded for reporting; null if the count is 0."""
    # Limiting the dividend's precision gives the quotient a scale of 16, avoiding double rounding.
    return to_amount(
        expr(f"try_divide(CAST({total_col} AS {_TOTAL_TYPE}), {count_col})")
    )


def sum_rounded_amounts(amount_col: str) -> Column:
    """Aggregate amounts that are already rounded for reporting into an exact total."""
    return expr(f"sum(CAST({amount_col} AS decimal(26,2)))")
