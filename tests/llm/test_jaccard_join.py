"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_prose,
    split_words,
    words,
)
from tillstar.llm import jaccard_join, shingles, signature_tree
from tillstar.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tillstar.llm.queries import similar_documents


def meets_jaccard_threshold(left, right, min_percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= min_percent * (
        len(left) + len(right) - overlap
    )


def reference_components(rows, shingle_words, min_percent):
    def build_shingle_set(text):
        tokens = split_words(text, lower=True)
        starts = range(max(len(tokens) - shingle_words, 0) + bool(tokens))
        return {tuple(tokens[start : start + shingle_words]) for start in starts}

    shingle_sets = [build_shingle_set(text) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], min_percent):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    ids = (doc_id for doc_id, _ in rows)
    return sort_rows(
        zip(ids, map(len, shingle_sets), min_ids, map(len, components), degrees)
    )


def generate_near_duplicates(count):
    """Generate near-duplicate groups by editing earlier texts. Every third text shares a suffix."""
    rng = Random(1)
    texts = [words(seed, size) for seed, size in enumerate([3, 12, 40, 60, 60, 150])]
    while len(texts) < count:
        variant = list(rng.choice(texts[: rng.choice([6, 30, count])]))
        offset = rng.randrange(len(variant))
        variant[offset : offset + rng.randrange(3)] = words(
            len(texts), rng.randrange(3)
        )
        texts.append(variant or ["last"])
    boilerplate = words("common", 10)
    return [
        (n, " ".join(text + boilerplate * (n % 3 == 0))) for n, text in enumerate(texts)
    ]


def test_query_matches_all_pairs_reference(spark, corpus, corpus_texts):
    assert collect_sorted_rows(
        similar_documents(spark, corpus)
    ) == reference_components(corpus_texts, 4, 85)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 60)])
def test_counts_each_edge_exactly_once_across_tiles(
    cluster, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "_PART_SETS", 16)
    monkeypatch.setattr(shingles, "_HOT_SETS", 30)
    monkeypatch.setattr(shingles, "_BUCKET_SHINGLES", 1000)
    rows = generate_near_duplicates(300)
    expected = reference_components(rows, width, percent)
    assert max(degree for *_, degree in expected) > 16
    assert (
        collect_sorted_rows(
            find_jaccard_components(make_documents_df(cluster, rows), width, percent)
        )
        == expected
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    base = words("base", 104)
    other = words("other", 104)
    texts = {
        5: base,
        3: base[:84],
        4: other,
        6: other[:83],
        7: generate_prose(7).upper().split(),
    }
    rows = [(doc_id, " ".join(text), "en", "x") for doc_id, text in texts.items()]
    docs = make_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS, *[(n, *rows[-1][1:]) for n in range(10, 300)]]
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = {row for row in (*rows, *EDGE_CASE_ROWS) if row[0] not in (5, 904)}
    assert collect_sorted_rows(
        deduplicated_docs, "doc_id", "text", "lang", "source"
    ) == sort_rows(expected)


def test_tree_traversal_finds_all_similar_pairs_and_prunes_most_candidates(monkeypatch):
    rng = Random(1)
    sets = [
        set(rng.sample(range(n // 16 * 50, n // 16 * 50 + 44), 40)) for n in range(250)
    ]
    row_indices = np.repeat(np.arange(len(sets)), 40)
    bitmaps = signature_tree.build_bitmaps(
        np.array([t for tokens in sets for t in tokens]), row_indices, len(sets)
    )
    original_may_link = signature_tree._may_link
    comparison_counts = []
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: comparison_counts.append(len(args[2]))
        or original_may_link(*args),
    )

    def find_pairs(left, right):
        pair_batches = signature_tree.find_similar_pairs(
            bitmaps, np.full(len(sets), 40), left, right, 85
        )
        return sorted(pair for a, b in pair_batches for pair in zip(a, b))

    set_ids = np.arange(len(sets))
    expected = [
        (a, b)
        for a, b in combinations(set_ids, 2)
        if meets_jaccard_threshold(sets[a], sets[b], 85)
    ]
    assert expected and find_pairs(set_ids, set_ids) == expected
    assert sum(comparison_counts) < 0.1 * len(sets) ** 2 / 2
    assert find_pairs(set_ids[:5], set_ids[5:]) == [
        (a, b) for a, b in expected if a < 5 <= b
    ]
    assert find_pairs(set_ids[:0], set_ids) == []


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert similar_documents(spark, empty_corpus).collect() == []
