"""Tests for connected components, fuzzy string matching and customer entity resolution."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.builders import (
    make_df,
    collect_sorted_rows,
    new_session_with_conf,
    make_star,
)
from tillstar.analytics.golden_records import ResolvedCustomers
from tillstar.analytics.identity import find_similar_pairs
from tillstar.analytics.queries import customer_identity_groups
from tillstar.operators import similarity
from tillstar.operators.components import connected_components
from tillstar.operators.similarity import find_similar_texts
from tillstar.schema import CUSTOMER
from tillstar.star.model import Star


def reference_connected_components(nodes, edges):
    """Return sorted (node, smallest node in its component, component size) tuples."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def edit_distance(source, target):
    costs = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_costs[j] + (source_char != target_char)
            costs.append(min(prev_costs[j + 1] + 1, costs[-1] + 1, substitution_cost))
    return costs[-1]


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = Random(1)
    edges = [(node, node + 1) for node in range(120)] + [
        (900, leaf) for leaf in range(500, 800)
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    result_df = connected_components(
        make_df(spark, "x bigint, y bigint", [*edges, *edges, (-1, -1)])
    )
    assert collect_sorted_rows(result_df) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("small_block", [1, 1000], ids=["by segments", "directly"])
def test_find_similar_texts_returns_all_pairs_within_edit_distance(spark, small_block):
    rng = Random(1)
    texts = {
        "".join(rng.choices("ab\U0001f431", k=rng.randrange(9))) for _ in range(150)
    }
    rows = [
        *((1, text) for text in texts),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (1, None),
    ]
    result_df = find_similar_texts(
        make_df(spark, "zip int, name string", rows), ["zip"], "name", small_block
    )
    pairs = [
        (1, *pair, edit_distance(*pair)) for pair in combinations(sorted(texts), 2)
    ]
    assert collect_sorted_rows(result_df) == [pair for pair in pairs if pair[-1] <= 2]


def test_large_block_with_same_surname_is_spread_across_partitions(spark):
    session = new_session_with_conf(
        spark, shuffle_partitions=16, adaptive_coalescePartitions_enabled=False
    )
    rng = Random(1)
    names = {
        "".join(rng.choices("abcdefgh", k=7)) + " featherstonehaugh"
        for _ in range(2000)
    }
    texts_df = make_df(session, "zip int, text string", [(1, name) for name in names])
    pairs_df = similarity._pairs_by_signature(
        texts_df, ["zip"], similarity.SMALL_BLOCK_SIZE
    )
    rows = collect_sorted_rows(pairs_df.withColumn("task", spark_partition_id()))
    expected = duckdb.sql(
        """WITH names AS (SELECT unnest($1) AS name)
        SELECT a.name, b.name FROM names a JOIN names b ON a.name < b.name
        WHERE levenshtein(a.name[:7], b.name[:7]) <= 2""",
        params=[list(names)],
    )
    assert {row[1:3] for row in rows} == set(expected.fetchall())
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 5


def test_members_with_common_name_are_paired_exactly_once(spark):
    first_names = ["Ann", "ANN", "ann", "Ann", "Ann", "Anna", "Bartholomew", None]
    shared_attrs = {
        "customer_last_name": "Lee",
        "customer_country": "US",
        "customer_postal_code": "1",
    }
    star = make_star(
        spark,
        [],
        customer=[{"customer_first_name": n, **shared_attrs} for n in first_names],
    )
    pairs_df = find_similar_pairs(star.dimension(CUSTOMER), tile_size=2)
    assert collect_sorted_rows(pairs_df) == [
        (a, b, int(b == 6)) for a, b in combinations(range(1, 7), 2)
    ]


def test_identity_groups_link_transitively_by_id_and_email(cluster, data_dir):
    dataset = data_dir / "sf0.001"
    customers_path, facts_path = (
        f"'{dataset}/dwh_{name}.parquet'" for name in ("customer", "fact")
    )
    edges = duckdb.sql(f"""
        WITH clues AS (
            SELECT customer_key, 'email ' || nullif(lower(trim(customer_email, ' ')), '') AS clue
            FROM {customers_path}
            UNION
            SELECT customer_key, 'id ' || sale_customer_id
            FROM {facts_path} JOIN {customers_path} USING (customer_key)
        )
        SELECT one.customer_key, other.customer_key FROM clues one JOIN clues other USING (clue)
    """).fetchall()
    keys = [
        key
        for (key,) in duckdb.sql(
            f"SELECT customer_key FROM {customers_path}"
        ).fetchall()
    ]
    assert collect_sorted_rows(
        customer_identity_groups(cluster, str(dataset))
    ) == reference_connected_components(keys, edges)


# Synthetic people mapped to their customer dimension rows (name, age, email, address and pet).
PEOPLE = {
    "misspelt, then moved": [
        ("Marianne", "Duval", 30, "md@example.com", "FR", "100"),
        ("Mariane", "DUVAL", 30, None, "FR", "100"),
        ("Marianne", "Duval", 31, " MD@example.com", "BE", "200"),
        ("Mariane", "Duval", None, None, "FR", "100"),
    ],
    "shares the family's email": [
        ("Pierre", "Duval", 33, "md@example.com", "FR", "100")
    ],
    "grandparent of the same name": [("Marianne", "Duval", 81, None, "FR", "100")],
    "stranger of the same name": [
        ("Marianne", "Duval", 30, "none@example.com", "FR", "900")
    ],
    "another such stranger": [
        ("Marianne", "Duval", 30, "none@example.com", "DE", "901")
    ],
    "once without a last name": [
        ("Tomas", "Berg", 50, "tb@example.com", "SE", "300"),
        ("Tomas", None, None, "tb@example.com", None, None),
    ],
    "a rare name, twice": [
        ("Isolde", "Quill", 20, None, "NO", None, "dog", "Rex", "Pug"),
        ("Isolde", "Quill", 21, None, "NO", None, "dog", "Bo", "Pug"),
    ],
    "a common name, known by the pet": [
        ("Sam", "Smith", 20, None, "UK", None, "dog", "Rex", "Pug"),
        ("Sam", "Smith", 20, None, "UK", "400", "dog", "REX", "Pug"),
    ],
    "the common name with that breed": [
        ("Sam", "Smith", 20, None, "UK", None, "dog", "Bo", "Pug")
    ],
    "the common name with a cat": [
        ("Sam", "Smith", 20, None, "UK", None, "cat", "Bo", "Manx")
    ],
    "once misspelt and without an age": [
        ("Henriette", "Moreau", 30, None, "FR", "500"),
        ("Henriette", "Morreau", None, None, "FR", "500"),
    ],
    "an elder who could be that one too": [
        ("Henriette", "Moreau", 81, None, "FR", "500")
    ],
    "one of a couple": [("Daniel", "Garcia", 40, "dg@example.com", "ES", "600")],
    "the other of that couple": [
        ("Daniela", "Garcia", 39, "garcia@example.com", "ES", "600")
    ],
    "the start of a chain of ages": [
        ("Kim", "Park", age, None, "KR", "700") for age in (20, 23)
    ],
    "the end of that chain": [
        ("Kim", "Park", age, None, "KR", "700") for age in (26, 27)
    ],
    "nothing known": [(None,) * 6],
    **{name: [(name, "Roe", 40, "none@example.com", "US", name)] for name in "ABCD"},
}


@pytest.fixture(scope="module")
def people(spark):
    members = [
        dict(zip(CUSTOMER.attributes, row)) for rows in PEOPLE.values() for row in rows
    ]
    purchases = [(1, 20200101), (1, 20200201), (2, 20200301), (3, 20210101)]
    facts = [
        {"customer_key": k, "date_key": day, "sale_total_price": 2.5}
        for k, day in purchases
    ]
    return ResolvedCustomers(make_star(spark, facts, customer=members))


def test_members_resolve_to_expected_golden_keys(people):
    person_labels = [person for person, rows in PEOPLE.items() for _ in rows]
    assert collect_sorted_rows(people.links()) == [
        (key, person_labels.index(person) + 1, len(PEOPLE[person]))
        for key, person in enumerate(person_labels, 1)
    ]


def test_golden_record_uses_most_frequent_name_and_latest_address(people):
    golden_by_key = {row.golden_key: row for row in people.golden_records().collect()}
    assert len(golden_by_key) == len(PEOPLE)
    assert golden_by_key[1][:8] == (
        1,
        4,
        "Marianne",
        "Duval",
        31,
        "md@example.com",
        "BE",
        "200",
    )
    assert golden_by_key[1][-4:] == (4, 10.0, date(2020, 1, 1), date(2021, 1, 1))
    assert "none@example.com" not in {
        row.customer_email for row in golden_by_key.values()
    }


def test_matching_meets_precision_and_recall_targets_on_injected_members(
    spark, data_dir
):
    star = Star.at(spark, str(data_dir / "sf0.1"))
    complete_df = star.dimension(CUSTOMER).dropna(subset=CUSTOMER.attributes[:6])
    typo = expr("overlay(customer_last_name PLACING 'x' FROM 2)")
    non_matching_attrs = {"customer_email": expr("customer_key || '@example.com'")}
    non_matching_attrs["customer_pet_name"] = lit(None).cast("string")
    # Synthetic changes to existing members: the first three preserve identity, the last two don't.
    perturbations = [
        {"customer_last_name": typo},
        {"customer_postal_code": lit("moved"), "customer_age": col("customer_age") + 1},
        {"customer_last_name": typo, "customer_age": lit(None).cast("int")},
        {"customer_age": col("customer_age") + 30, **non_matching_attrs},
        {
            "customer_first_name": expr("customer_first_name || 'a'"),
            **non_matching_attrs,
        },
    ]
    members_df = star.dimension(CUSTOMER)
    for bucket, perturbation in enumerate(perturbations):
        perturbed_df = complete_df.filter(f"customer_key % 50 = {bucket}").withColumns(
            perturbation
        )
        members_df = members_df.union(
            perturbed_df.withColumn("customer_key", -col("customer_key"))
        )
    augmented_star = Star(
        spark, lambda name: members_df if name == CUSTOMER.table else star.table(name)
    )

    golden_keys = dict(
        collect_sorted_rows(
            ResolvedCustomers(augmented_star).links(), "customer_key", "golden_key"
        )
    )
    outcomes = Counter(
        (-key % 50 < 3, golden_keys[key] == golden_keys[-key])
        for key in golden_keys
        if key < 0
    )
    recall = outcomes[True, True] / (outcomes[True, True] + outcomes[True, False])
    precision = outcomes[True, True] / (outcomes[True, True] + outcomes[False, True])
    print(f"{outcomes.total()} planted: precision {precision:.3f}, recall {recall:.3f}")
    assert precision >= 0.99 and recall >= 0.95
