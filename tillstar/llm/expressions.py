"""Column expressions for the arrays and spans of a single text, running in near-linear time.

A *span* is a struct with a zero-based ``start`` and an exclusive ``end``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

_BLOCK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    fields = {"start": start, "end": end, **extra_fields}
    return struct(*(value.alias(name) for name, value in fields.items()))


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Each pass doubles the stride. Appending to an array instead would copy it for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array, scan_step)

    return let(values, scan)


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps in ``0..length`` before, between and after the spans, which may overlap.

    There is always one more gap than there are covered ranges, so a gap may be empty.
    """
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(sort_array(spans["start"]), length)
    gaps = zip_with(starts, ends, lambda start, end: span(start, end))
    return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, with offsets measured in code points.

    ``substring`` scans from the start of its input, so only the blocks covering a span are passed.
    """

    def extract_span(blocks: Column, bounds: Column) -> Column:
        first, last = (
            (bounds[field] / _BLOCK_CHARS).cast("int") for field in ("start", "end")
        )
        block_text = array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return substring(
            block_text,
            bounds["start"] % _BLOCK_CHARS + 1,
            bounds["end"] - bounds["start"],
        )

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let(
        text_blocks,
        lambda blocks: transform(spans, lambda bounds: extract_span(blocks, bounds)),
    )
