"""Clean and cast the 50 string fields of a sale. Records with invalid values are never dropped."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, isnotnull, isnull, lit, when

from tillstar.functions.hashing import business_key, fingerprint, length_prefixed_key
from tillstar.functions.parsing import PARSERS
from tillstar.functions.text import clean
from tillstar.schema import FIELD_NAMES, FIELD_TYPES, PARSED_FIELDS, Entity

# Building expressions over all fields takes hundreds of JVM calls, and every micro-batch needs
# them again. Column expressions are immutable, so each is built once and cached.


@cache
def all_field_names() -> Column:
    """Return the 50 field names as an array literal."""
    return lit(list(FIELD_NAMES))


@cache
def cleaned(name: str) -> Column:
    """Trim spaces from the field, returning null if the result is empty."""
    return clean(name)


@cache
def typed(name: str) -> Column:
    """Clean the field and cast it to its type, returning null if parsing fails."""
    parser = PARSERS.get(FIELD_TYPES[name])
    return parser(name) if parser else cleaned(name)


@cache
def is_unreadable(name: str) -> Column:
    """Return whether the field is non-blank but cannot be parsed as its type."""
    return isnull(typed(name)) & isnotnull(cleaned(name))


@cache
def has_unreadable_field() -> Column:
    """Return whether any numeric or date field of a record fails to parse."""
    return reduce(or_, map(is_unreadable, PARSED_FIELDS))


@cache
def unreadable_fields() -> Column:
    """Return the names of a record's unparseable fields."""
    return array_compact(
        array(*(when(is_unreadable(name), name) for name in PARSED_FIELDS))
    )


@cache
def entity_hash(entity: Entity) -> Column:
    """Compute an entity's business key from its already typed attributes."""
    hash_func = length_prefixed_key if entity.length_prefixed else business_key
    return hash_func(entity.attributes)


@cache
def record_fingerprint() -> Column:
    """Return a fingerprint that two records share if and only if all their cleaned fields match."""
    return fingerprint(
        cleaned(name).alias(str(index)) for index, name in enumerate(FIELD_NAMES)
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Clean any of the 50 fields that are present; other columns pass through."""
    return records.withColumns({name: cleaned(name) for name in _fields_of(records)})


def type_records(records: DataFrame) -> DataFrame:
    """Clean and cast any of the 50 fields that are present; other columns pass through."""
    return records.withColumns({name: typed(name) for name in _fields_of(records)})


def with_business_keys(df: DataFrame, *entities: Entity) -> DataFrame:
    """Add a business key column for each entity. ``df`` must contain its typed attributes."""
    return df.withColumns(
        {entity.business_key: entity_hash(entity) for entity in entities}
    )


def _fields_of(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name in FIELD_TYPES]
