"""Parse numbers and dates from strings. Invalid input returns null instead of raising.

Each parser validates the format before casting. Spark's casts accept values that are invalid in
an export (``1.5f``, control characters) and reject the rest by throwing, which is slow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    replace,
    rlike,
    substring_index,
    trim,
    when,
)

_DIGITS_FIRST = r"\d++(?:\.\d*+)?"
_POINT_FIRST = r"\.\d++"
_DOUBLE = rf"(?:{_DIGITS_FIRST}|{_POINT_FIRST})(?:[eE][+-]?\d++)?|NaN|Infinity"

# Exports write dates as M/d/yyyy.
_DATE = r"\A *+\d\d?/\d\d?/(?!0000)\d{4} *+\z"


def _is_number(text: Column | str, pattern: str) -> Column:
    return rlike(text, lit(rf"\A\s*+[+-]?(?:{pattern})\s*+\z"))


def parse_int(text: Column | str) -> Column:
    """Parse a 32-bit integer, truncating fractions (``-12.7`` is -12) and rejecting exponents."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(_is_number(text, _DIGITS_FIRST), integer_part).when(
        _is_number(text, _POINT_FIRST), 0
    )


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number with an optional exponent, ``NaN`` or ``Infinity`` as a double."""
    return when(_is_number(text, _DOUBLE), trim(text).try_cast("double"))


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in month/day/year format with a four-digit year.

    The parts are rearranged into ISO order and cast. ``to_date`` would convert via a timestamp,
    which is slower and depends on the session's time zone and parser policy.
    """
    year = substring_index(trim(text), "/", -1)
    month_and_day = replace(substring_index(trim(text), "/", 2), lit("/"), lit("-"))
    parsed_date = concat_ws("-", year, month_and_day).try_cast("date")
    return when(rlike(text, lit(_DATE)), parsed_date)


PARSERS = {"int": parse_int, "double": parse_double, "date": parse_date}
