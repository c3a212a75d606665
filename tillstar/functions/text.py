"""String cleaning, concatenation and normalization."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)


def clean(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and case are preserved."""
    return nullif(trim(text), lit(""))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space; return an empty string if both are missing."""
    return trim(concat_ws(" ", first_name, last_name))


def _build_accent_map() -> dict[str, str]:
    """Map lowercase Latin letters with accents or strokes to their base letters."""
    accent_map = {"ø": "o", "ł": "l", "đ": "d"}
    for letter in map(chr, range(0xE0, 0x180)):
        base_letter = unicodedata.normalize("NFD", letter)[0]
        if letter.islower() and base_letter != letter:
            accent_map[letter] = base_letter
    return accent_map


def fold(text: Column | str) -> Column:
    """Normalize text for matching to unaccented lowercase letters and digits; null if empty."""
    accent_map = _build_accent_map()
    lowercased = lower(text)
    # translate does a lookup per character, so skip it for ASCII text.
    unaccented = when(length(text) == octet_length(text), lowercased).otherwise(
        translate(lowercased, "".join(accent_map), "".join(accent_map.values()))
    )
    return nullif(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), lit(""))
