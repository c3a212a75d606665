"""Parse CSV text into records and values.

The dialect uses comma delimiters, LF or CRLF line endings, and ``"`` around values that contain a
comma, a line break or a quote (escaped by doubling). Backslashes are literal, as is a lone quote
inside an unquoted value. All regex repetitions are possessive to avoid stack overflows on long
values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

_OPENING_QUOTE = r'(?<![^,\n])"'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_VALUE = rf'{_OPENING_QUOTE}{_QUOTED_TEXT}"'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED_VALUE}|"|\r(?!\n))++'
_VALUE_AND_COMMA = rf'\G"?((?<!")[^,]*+|(?<="){_QUOTED_TEXT}(?=",))"?,'
_ENDS_IN_QUOTES = (
    rf'\A(?:[^"]++|{_QUOTED_VALUE}|(?<=[^,])")*+{_OPENING_QUOTE}{_QUOTED_TEXT}\z'
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that spreadsheet programs add to files."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, dropping line endings and empty lines."""
    return regexp_extract_all(strip_byte_order_mark(text), lit(_RECORD), 0)


def split_values(record: Column | str) -> Column:
    """Split a record into values and strip enclosing quotes. Embedded quotes remain escaped."""
    return regexp_extract_all(concat(record, lit(",")), lit(_VALUE_AND_COMMA), 1)


def undouble_quotes(value: Column | str) -> Column:
    """Unescape the doubled quotes in a value returned by ``split_values``."""
    return replace(value, lit('""'), lit('"'))


def header_names(header: Column | str) -> Column:
    """Parse a header record into column names."""
    return transform(split_values(header), undouble_quotes)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted value."""
    prefixed_line = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), prefixed_line.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )
