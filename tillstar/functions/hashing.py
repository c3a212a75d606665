"""Hash expressions for business keys and row fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

# Business key serialization format. Keys already stored downstream depend on both values.
SEPARATOR = "||"
NULL_MARKER = "__NULL__"


def business_key_text(names: Iterable[str]) -> Column:
    """Concatenate the named columns as strings separated by ``||``, with nulls as ``__NULL__``."""
    parts = ", ".join(f"coalesce(string({name}), '{NULL_MARKER}')" for name in names)
    return expr(f"concat_ws('{SEPARATOR}', {parts})")


def business_key(names: Iterable[str]) -> Column:
    """Return the SHA-256 hex digest of ``business_key_text``.

    Values that contain the separator or the null marker can cause key collisions.
    ``audits.feed.find_key_collisions`` detects them; ``length_prefixed_key`` avoids them.
    """
    return sha2(business_key_text(names), 256)


def length_prefixed_key(names: Iterable[str]) -> Column:
    """Return the SHA-256 hex digest of the named columns in a length-prefixed encoding.

    Each value is encoded as ``<length in code points>:<text>``, or ``-`` if null. No value can be
    mistaken for a separator or null, so distinct inputs produce distinct keys.
    """
    string_cols = (F.col(name).cast("string") for name in names)
    parts = (
        coalesce(concat(length(col), lit(":"), col), lit("-")) for col in string_cols
    )
    return sha2(concat(*parts), 256)


def fingerprint(columns: Iterable[Column | str]) -> Column:
    """Return a 32-byte hash of the columns for null-safe equality comparison."""
    return unhex(sha2(to_json(struct(*columns), {"ignoreNullFields": "true"}), 256))
