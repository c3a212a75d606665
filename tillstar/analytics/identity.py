"""Rule-based identity resolution for customer dimension members.

Any attribute change creates a new member, so one person often appears as several report rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    xxhash64,
)

from tillstar.functions.text import clean
from tillstar.operators.components import connected_components, build_group_edges
from tillstar.operators.frames import get_shuffle_partitions
from tillstar.operators.joins import lookup_join
from tillstar.operators.similarity import find_similar_texts
from tillstar.operators.staging import stage
from tillstar.schema import CUSTOMER
from tillstar.star.model import Star

ADDRESS_COLUMNS = ["customer_country", "customer_postal_code"]


def find_similar_pairs(customers: DataFrame, tile_size: int = 1000) -> DataFrame:
    """Find member pairs in the same postal code whose lowercase names are within edit distance 2.

    Names are deduplicated before comparison and expanded to member pairs only in the result. To
    avoid join skew, very common names are salted into buckets of about ``tile_size`` members,
    which are spread across tasks.
    """
    full_name = lower(concat("customer_first_name", lit(" "), "customer_last_name"))
    named_members = customers.select(
        *ADDRESS_COLUMNS, full_name.alias("text_b"), "customer_key"
    ).dropna()
    group_columns = (*ADDRESS_COLUMNS, "text_b")
    duplicate_names = stage(
        named_members.groupBy(*group_columns).count().filter(col("count") > 1)
    )
    matches = find_similar_texts(named_members, ADDRESS_COLUMNS, "text_b").union(
        duplicate_names.select(*ADDRESS_COLUMNS, "text_b", "text_b", lit(0))
    )
    skewed_keys = duplicate_names.filter(col("count") > tile_size)
    num_salts = coalesce(ceil(col("count") / tile_size), lit(1))

    def join_members(
        pairs: DataFrame, name_col: str, key_col: str, spread_by: str
    ) -> DataFrame:
        """Join members on address and ``name_col``, adding their customer key as ``key_col``."""
        join_keys = (*ADDRESS_COLUMNS, name_col)

        def add_salt(df: DataFrame, salt: Column, spread_col: str) -> DataFrame:
            with_counts = lookup_join(
                df, {join_keys: skewed_keys.toDF(*join_keys, "count")}, spread_col
            )
            salted = with_counts.withColumn("tile", salt).drop("count")
            return salted.repartition(
                get_shuffle_partitions(df.sparkSession), *join_keys, "tile"
            )

        replicated_pairs = add_salt(
            pairs, explode(sequence(lit(0), num_salts - 1)), spread_by
        )
        members = add_salt(
            named_members.toDF(*join_keys, key_col),
            pmod(xxhash64(key_col), num_salts),
            key_col,
        )
        return replicated_pairs.join(members, [*join_keys, "tile"]).drop("tile")

    return (
        join_members(
            join_members(matches, "text_a", "one", "text_b"), "text_b", "other", "one"
        )
        .filter((col("distance") > 0) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("key_a"),
            greatest("one", "other").alias("key_b"),
            col("distance").alias("name_distance"),
        )
    )


def assign_groups(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_key`` and ``group_size`` from the connected components of ``edges``."""
    components = connected_components(edges).withColumnRenamed("node", "customer_key")
    return customers.join(components, "customer_key", "left").select(
        *customers.columns,
        coalesce("component", "customer_key").alias("group_key"),
        coalesce("component_size", lit(1)).alias("group_size"),
    )


def get_customer_accounts(star: Star) -> DataFrame:
    """Return distinct (``customer_key``, ``sale_customer_id``) pairs, excluding orphaned keys."""
    accounts = star.facts.select("customer_key", "sale_customer_id").dropna().distinct()
    return accounts.join(star.dimension(CUSTOMER), "customer_key", "left_semi")


def build_identity_groups(star: Star) -> DataFrame:
    """Group members that are transitively linked by shared source IDs or email addresses.

    This is the loosest definition of "the same customer": even a placeholder email links its users.
    See ``golden_records`` for stricter matching.
    """
    customers = star.dimension(CUSTOMER)
    emails = customers.select(
        "customer_key", lower(clean("customer_email")).alias("email")
    )
    identifiers = get_customer_accounts(star).unionByName(
        emails.dropna(), allowMissingColumns=True
    )
    edges = build_group_edges(
        identifiers, ("sale_customer_id", "email"), "customer_key"
    )
    return assign_groups(customers.select("customer_key"), edges)
