"""Entity resolution: merge likely duplicate customer dimension members into golden records.

No single attribute proves identity: families share an email and an address, checkouts share a
walk-in account, and unrelated people share a name. Two members match only if all of these hold:

* their names are equal apart from case, accents and up to two typos;
* their ages, if both are known, are consistent with one person over the data's time span;
* they share a *match key* (the ``clue`` column): an account, an email, an address, or a pet's name
  and type within a country.

If the first names differ, a single non-account match key is not enough, since Daniel and Daniela
may share a household. A second key or equal ages is required, plus one more if the emails differ.

A customer who moves keeps their other match keys, and matches are transitive. An account or email
used with many first names is a placeholder and is excluded from matching. Two rules are looser:

* A member with an incomplete name matches on an account or email that only one person uses.
* A name alone is enough if, within its country, it always has a consistent age and one pet breed.

Transitive matches must not merge members that a direct comparison would reject. Members with a null
age are therefore assigned to only one person, and a group with too wide an age range is split into
age bands.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    isnull,
    lag,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_replace,
    reverse,
    size,
    struct,
    when,
)

from tillstar.analytics.identity import (
    ADDRESS_COLUMNS,
    get_customer_accounts,
    assign_groups,
)
from tillstar.functions.money import exact_sum, coalesce_zero, to_amount
from tillstar.functions.statistics import varies
from tillstar.functions.text import fold
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import repartition_small_input, union_all
from tillstar.operators.joins import lookup_join, with_group_totals
from tillstar.operators.similarity import find_similar_texts
from tillstar.operators.staging import stage, stage_as_table
from tillstar.schema import CUSTOMER
from tillstar.star.model import Star

MAX_AGE_GAP = 3
HOUSEHOLD_SIZE = 4
LETTERS_PER_TYPO = 6

_PET_COLUMNS = ["customer_pet_type", "customer_pet_name", "customer_pet_breed"]
_PERSONAL_MATCH_KEY_PATTERN = r"^(account|email):"


def _normalize_email() -> Column:
    email = lower(regexp_replace("customer_email", r"[\s\p{Z}]+", ""))
    return when(email.contains("@"), email)


def _build_match_key(key_type: str, *parts: Column) -> Column:
    """Build a match key string prefixed with its type; null if any part is null."""
    return concat(
        lit(key_type), *(token for part in parts for token in (lit(":"), part))
    )


def _is_match_key_type(key_type: str) -> Column:
    return col("clue").startswith(f"{key_type}:")


def _build_match_profiles(star: Star) -> DataFrame:
    """Return each member's normalized text attributes, age and match keys (``clues``)."""
    country = col("country")
    members = repartition_small_input(star.dimension(CUSTOMER)).withColumn(
        "country", fold("customer_country")
    )
    profiles = members.select(
        "customer_key",
        "country",
        fold("customer_first_name").alias("first"),
        fold("customer_last_name").alias("last"),
        fold("customer_pet_breed").alias("breed"),
        col("customer_age").cast("long").alias("age"),
        array(
            _build_match_key("email", _normalize_email()),
            _build_match_key("address", country, fold("customer_postal_code")),
            _build_match_key(
                "pet", country, fold("customer_pet_type"), fold("customer_pet_name")
            ),
        ).alias("clues"),
    )
    return stage_as_table(
        profiles.withColumn("name", concat("first", lit(" "), "last"))
    )


def _clues(star: Star, profiles: DataFrame) -> DataFrame:
    """Return one row per member and non-placeholder match key, with normalized names and age."""
    account_key = _build_match_key("account", col("sale_customer_id").cast("string"))
    account_match_keys = get_customer_accounts(star).select(
        "customer_key", account_key.alias("clue")
    )
    match_keys = stage(
        profiles.withColumn("clue", explode(array_compact("clues")))
        .unionByName(profiles.join(account_match_keys, "customer_key"))
        .drop("clues", "country", "breed")
    )
    placeholders = (
        match_keys.filter(col("clue").rlike(_PERSONAL_MATCH_KEY_PATTERN))
        .groupBy("clue")
        .agg(count_distinct("first").alias("users"))
        .filter(col("users") > HOUSEHOLD_SIZE)
    )
    flagged = lookup_join(match_keys, {"clue": placeholders}, spread_by="customer_key")
    return stage(flagged.filter(isnull("users")).drop("users"))


def _filter_corroborated_pairs(pairs: DataFrame, clues: DataFrame) -> DataFrame:
    """Keep fuzzy name matches that have equal first names or enough corroborating evidence."""
    features = stage(
        clues.groupBy("customer_key", "first").agg(
            collect_set(when(~_is_match_key_type("account"), col("clue"))).alias(
                "clues"
            ),
            F.max(when(_is_match_key_type("email"), col("clue"))).alias("email"),
        )
    )
    columns = ("key", "first", "clues", "email")
    lookups = {
        f"{prefix}key": features.toDF(*(prefix + c for c in columns))
        for prefix in ("", "other_")
    }
    match_score = (
        size(array_intersect("clues", "other_clues"))
        + 2 * _is_match_key_type("account").cast("int")
        + coalesce_zero((col("age") == col("other_age")).cast("int"))
        - coalesce_zero((col("email") != col("other_email")).cast("int"))
    )
    enriched_pairs = lookup_join(stage(pairs), lookups, spread_by=("key", "other_key"))
    return enriched_pairs.filter(
        (col("first") == col("other_first")) | (match_score >= 2)
    )


def _match_full_names(clues: DataFrame) -> DataFrame:
    """Return edges between the customer keys of matching members that have full names."""
    # Deduplicate on match key, name and age, using the lowest customer key as the representative.
    dedup_columns = ("clue", "name", "age")
    named_members = clues.dropna(subset="name")
    representatives = stage(
        named_members.groupBy(*dedup_columns).agg(F.min("customer_key").alias("key"))
    )
    mapped = lookup_join(
        named_members,
        {dedup_columns: representatives},
        spread_by="customer_key",
        match_nulls=True,
    )
    exact_edges = mapped.select("customer_key", "key")

    age_window = Window.partitionBy("clue", "name").orderBy("age")
    adjacent_pairs = representatives.select(
        "key",
        "age",
        lag("key").over(age_window).alias("other_key"),
        lag("age").over(age_window).alias("other_age"),
    ).dropna(subset="other_key")

    min_length = least(length("text_a"), length("text_b"))
    fuzzy_pairs = (
        find_similar_texts(representatives, ["clue"], "name")
        .filter(col("distance") * LETTERS_PER_TYPO <= min_length)
        .join(representatives.withColumnRenamed("name", "text_a"), ["clue", "text_a"])
        .join(
            representatives.toDF("clue", "text_b", "other_age", "other_key"),
            ["clue", "text_b"],
        )
    )
    fuzzy_pairs = _filter_corroborated_pairs(fuzzy_pairs, clues).select(
        *adjacent_pairs.columns
    )
    within_age_gap = coalesce_zero(F.abs(col("age") - col("other_age"))) <= MAX_AGE_GAP
    return exact_edges.union(
        union_all([adjacent_pairs, fuzzy_pairs])
        .filter(within_age_gap)
        .select("key", "other_key")
    )


def _match_incomplete_names(clues: DataFrame) -> DataFrame:
    """Link each member with an incomplete name to the sole user of its account or email."""
    personal_keys = with_group_totals(
        clues.filter(col("clue").rlike(_PERSONAL_MATCH_KEY_PATTERN)),
        "clue",
        "customer_key",
        owner=min_by("customer_key", struct(isnull("name"), "customer_key")),
        shared=varies("first")
        | varies("last")
        | (coalesce_zero(F.max("age") - F.min("age")) > MAX_AGE_GAP),
    )
    return (
        personal_keys.filter(isnull("name") & ~col("shared"))
        .filter(col("owner") != col("customer_key"))
        .groupBy("customer_key")
        .agg(F.min("owner"))
    )


def _match_rare_names(profiles: DataFrame) -> DataFrame:
    """Link members that share a name and country if all have one pet breed and similar ages."""
    name_groups = with_group_totals(
        profiles.dropna(subset=["country", "name", "breed", "age"]),
        ("country", "name"),
        "customer_key",
        owner=F.min("customer_key"),
        is_rare=~varies("breed") & (F.max("age") - F.min("age") <= MAX_AGE_GAP),
    )
    return name_groups.filter("is_rare").select("customer_key", "owner")


def _assign_golden_keys(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``customer_key`` to its ``golden_key`` and ``member_count``."""
    ages = profiles.select("customer_key", "age")
    lookups = {side: ages.toDF(side, f"{side}_age") for side in ("one", "other")}
    edges = stage(lookup_join(stage(edges), lookups, spread_by=("one", "other")))
    has_one_null_age = isnull("one_age") != isnull("other_age")

    components = stage(
        assign_groups(ages, edges.filter(~has_one_null_age).select("one", "other"))
    )
    age_band = floor((col("age") - col("youngest")) / (MAX_AGE_GAP + 1))
    groups = stage(
        with_group_totals(
            components, "group_key", "customer_key", youngest=F.min("age")
        ).select(
            "customer_key", struct("group_key", age_band.alias("band")).alias("group")
        )
    )

    # Merge each group with null ages into the group it shares the most edges with.
    lookups = {side: groups.toDF(side, f"{side}_group") for side in ("one", "other")}
    group_pair = array("one_group", "other_group")
    null_age_first = when(isnull("one_age"), group_pair).otherwise(reverse(group_pair))
    merge_targets = (
        lookup_join(edges.filter(has_one_null_age), lookups, spread_by=("one", "other"))
        .groupBy(null_age_first[0].alias("group"), null_age_first[1].alias("joins"))
        .count()
        .groupBy("group")
        .agg(min_by("joins", struct(-col("count"), "joins")).alias("joins"))
    )
    joined = lookup_join(groups, {"group": merge_targets}, spread_by="customer_key")
    resolved = stage(
        joined.select("customer_key", coalesce("joins", "group").alias("person"))
    )
    aggregates = {"golden_key": F.min("customer_key"), "member_count": count(lit(1))}
    return with_group_totals(resolved, "person", "customer_key", **aggregates).drop(
        "person"
    )


class ResolvedCustomers:
    """Customer dimension members resolved to distinct people."""

    def __init__(self, star: Star):
        self._star = star
        profiles = _build_match_profiles(star)
        self._clues = _clues(star, profiles)
        rules = {
            "whole names": partial(_match_full_names, self._clues),
            "incomplete names": partial(_match_incomplete_names, self._clues),
            "rare names": partial(_match_rare_names, profiles),
        }
        matches = run_concurrently(star.spark, rules).values()
        edges = union_all(rule_edges.toDF("one", "other") for rule_edges in matches)
        self._members = star.dimension(CUSTOMER).join(
            _assign_golden_keys(profiles, edges), "customer_key"
        )

    def links(self) -> DataFrame:
        """Map each ``customer_key`` to its ``golden_key``, the person's lowest customer key."""
        return self._members.select("customer_key", "golden_key", "member_count")

    def golden_records(self) -> DataFrame:
        """Return one golden record per person, with sales totals across all their members.

        Survivorship rules: names come from the member with the most orders, since typos rarely
        recur. Other attributes come from the most recently active member with a non-null value.
        Address and pet columns are each selected as a unit, and placeholder emails are excluded.
        """
        sales_totals = (
            self._star.sales("sale_date")
            .groupBy("customer_key")
            .agg(
                count(lit(1)).alias("orders"),
                exact_sum("sale_total_price").alias("amount"),
                F.min("sale_date").alias("first_date"),
                F.max("sale_date").alias("last_date"),
            )
        )
        valid_emails = self._clues.filter(_is_match_key_type("email"))
        members = (
            self._members.join(sales_totals, "customer_key", "left")
            .join(valid_emails.select("customer_key", "clue"), "customer_key", "left")
            .withColumn(
                "customer_email", when(col("clue").isNotNull(), _normalize_email())
            )
        )

        def select_survivor(columns: list[str], *order_by: str) -> dict[str, Column]:
            non_null_count = sum(col(name).isNotNull().cast("int") for name in columns)
            survivor = max_by(
                struct(*columns), struct(non_null_count, *order_by, "customer_key")
            )
            return {name: survivor[name] for name in columns}

        attributes = {
            **select_survivor(["customer_first_name"], "orders", "last_date"),
            **select_survivor(["customer_last_name"], "orders", "last_date"),
            **select_survivor(["customer_age"], "last_date"),
            **select_survivor(["customer_email"], "last_date"),
            **select_survivor(ADDRESS_COLUMNS, "last_date"),
            **select_survivor(_PET_COLUMNS, "last_date"),
        }
        return members.groupBy("golden_key", "member_count").agg(
            *(value.alias(name) for name, value in attributes.items()),
            coalesce_zero(F.sum("orders")).alias("order_count"),
            to_amount(coalesce_zero(F.sum("amount"))).alias("revenue"),
            F.min("first_date").alias("first_sale_date"),
            F.max("last_date").alias("last_sale_date"),
        )
