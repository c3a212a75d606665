"""Pre-load audits of the record feed: field profiles, business key issues and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    length,
    lit,
    min_by,
    struct,
    when,
)

from tillstar.functions.dates import month_start, utc_day
from tillstar.functions.hashing import fingerprint
from tillstar.functions.money import exact_sum, to_amount
from tillstar.functions.parsing import PARSERS
from tillstar.functions.text import clean, fold
from tillstar.operators.frames import repartition_small_input, union_all
from tillstar.schema import ENTITIES, FIELD_NAMES, FIELD_TYPES, FIELDS, Entity
from tillstar.star.dimensions import aggregate_entity_variants
from tillstar.star.records import all_field_names, typed


def _fails_to_parse(field_name: Column, text: Column) -> Column:
    parse_failed = lit(False)
    for field_type, parse in PARSERS.items():
        names = [field.name for field in FIELDS if field.type == field_type]
        parse_failed = parse_failed | (field_name.isin(names) & parse(text).isNull())
    return text.isNotNull() & parse_failed


def profile_fields(records: DataFrame) -> DataFrame:
    """Count null, padded and unparseable values per field, and report the distinct count and
    maximum length of the cleaned values.

    All 50 fields share one scan and one shuffle of their distinct values, each parsed once.
    """
    text = col("text")
    value_counts = (
        repartition_small_input(records)
        .unpivot([], list(FIELD_NAMES), "field_name", "raw")
        .withColumn("text", clean("raw"))
        .groupBy("field_name", "text")
        .agg(
            count(lit(1)).alias("records"), count_if(text != col("raw")).alias("padded")
        )
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, col("records")))

    count_exprs = {
        "null_count": count_records_if(text.isNull()),
        "padded_count": F.sum("padded"),
        "failed_count": count_records_if(_fails_to_parse(col("field_name"), text)),
        "distinct_count": count(text),
    }
    profile = value_counts.groupBy("field_name").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(length(text)).alias("max_length"),
    )
    single_row_df = records.sparkSession.range(1, numPartitions=1)
    fields = single_row_df.select(explode(all_field_names()).alias("field_name"))
    return fields.join(profile, "field_name", "left").fillna(0, list(count_exprs))


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Find business keys shared by distinct attribute combinations, which a load would merge."""
    variants = union_all(
        aggregate_entity_variants(records, entity).select(
            lit(entity.name).alias("entity"),
            col(entity.business_key).alias("business_key"),
            fingerprint(entity.attributes).alias("variant"),
            "record_count",
            "first_id",
        )
        for entity in ENTITIES
    )
    return (
        variants.groupBy("entity", "business_key")
        .agg(
            count_distinct("variant").alias("variant_count"),
            F.sum("record_count").alias("record_count"),
            F.min("first_id").alias("first_record_id"),
        )
        .filter(col("variant_count") > 1)
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Find dimension members that differ only in case, accents, whitespace or punctuation but
    would be loaded separately. This is the opposite problem to ``find_key_collisions``.

    Returns one row per group of variants, identified by its most frequent ``business_key``.
    ``stray_records`` counts the records with other keys, which end up in separate report rows.
    """

    def fingerprint_members(entity: Entity) -> DataFrame:
        normalized_attributes = (
            fold(name).alias(name) if FIELD_TYPES[name] == "string" else name
            for name in entity.attributes
        )
        return aggregate_entity_variants(records, entity).select(
            lit(entity.name).alias("entity"),
            col(entity.business_key).alias("member"),
            fingerprint(normalized_attributes).alias("likeness"),
            "record_count",
        )

    usage_count = col("uses")
    return (
        union_all(map(fingerprint_members, ENTITIES))
        .groupBy("entity", "likeness", "member")
        .agg(F.sum("record_count").alias("uses"))
        .groupBy("entity", "likeness")
        .agg(
            min_by("member", struct(-usage_count, "member")).alias("business_key"),
            count(lit(1)).alias("member_count"),
            F.sum(usage_count).alias("record_count"),
            (F.sum(usage_count) - F.max(usage_count)).alias("stray_records"),
        )
        .filter(col("member_count") > 1)
        .drop("likeness")
    )


def arrival_delay_days() -> Column:
    """Return the days from sale to arrival: negative for early records, null for undated ones."""
    return datediff(utc_day("received_at"), typed("sale_date"))


def summarize_late_arrivals(records: DataFrame) -> DataFrame:
    """Aggregate record counts and revenue by sale month and arrival month.

    Shows how long late-arriving data keeps changing a month's totals after they are published.
    """
    return (
        records.withColumn("paid", typed("sale_total_price"))
        .groupBy(
            month_start(typed("sale_date")).alias("sale_month"),
            month_start(utc_day("received_at")).alias("arrival_month"),
        )
        .agg(
            count(lit(1)).alias("record_count"),
            to_amount(exact_sum("paid")).alias("revenue"),
            F.max(arrival_delay_days()).alias("max_delay_days"),
        )
    )
