"""Tests for detecting benchmark items, verbatim or with substituted template slots.
All questions are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_prose,
    split_words,
)
from tillstar.llm.decontamination import drop_contaminated, flag_contaminated
from tillstar.llm.queries import benchmark_contamination
from tillstar.llm.tables import CORPUS_DDL

QUESTION_TEMPLATE = (
    "{} walks {} to school and {} walks {} to the park. "
    "How much farther than {} does {} walk on each of these days?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "3 km", "Bob", "1.5 km", "Bob", "Ann"
)
NAMES_ONLY = "Paris, Rome, Oslo, Bern, Riga, Lima and Doha: 1 2 3 4 5 6 7"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Which gas do green plants absorb?"),
    (3, NAMES_ONLY),
    (4, "The of"),
    (5, None),
    (6, ""),
    (None, "an item that nobody gave a number to"),
]

# Case name -> (passage, expected item ids, whether template slots were substituted).
CASES = {
    "verbatim": (ORIGINAL_QUESTION, [1], False),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", " \n“ "), [1], False),
    "lower case": (ORIGINAL_QUESTION.lower(), [1], False),
    "refilled": (
        QUESTION_TEMPLATE.format("Élise", "12 miles", "Tom", "7 miles", "Tom", "Élise"),
        [1],
        True,
    ),
    "inconsistent": (
        QUESTION_TEMPLATE.format("Eve", "2 km", "Tom", "7 hours", "Max", "Liv"),
        [],
        False,
    ),
    "interrupted": (
        ORIGINAL_QUESTION.replace("park.", "park, as is well known."),
        [1],
        False,
    ),
    "the first half": (" ".join(ORIGINAL_QUESTION.split()[:14]), [1], False),
    "a common phrase": (" ".join(ORIGINAL_QUESTION.split()[-9:]), [], False),
    "a short item": ("which gas do green plants absorb", [2], False),
    "most of a short item": ("which gas do green plants emit", [], False),
    "two items": (f"{NAMES_ONLY} {ORIGINAL_QUESTION}", [1, 3], False),
    "other names": (
        "Kiev, Baku, Male, Suva, Apia, Dili and Lome: 7 6 5 4 3 2 1",
        [],
        False,
    ),
}


def benchmark(spark):
    return make_df(spark, CORPUS_DDL["benchmark"], BENCHMARK_ITEMS)


@pytest.fixture(scope="module")
def flags(cluster):
    texts = (
        f"{generate_prose(name)} {passage} {generate_prose(passage)}"
        for name, (passage, *_) in CASES.items()
    )
    flagged_docs = flag_contaminated(
        make_documents_df(cluster, enumerate(texts)), benchmark(cluster)
    )
    return dict(zip(CASES, flagged_docs.orderBy("doc_id").collect()))


@pytest.mark.parametrize("case", CASES)
def test_matches_passages_by_template(flags, case):
    row, (_, item_ids, refilled) = flags[case], CASES[case]
    assert (row.contaminated, row.item_ids, row.refilled) == (
        bool(item_ids),
        item_ids,
        refilled,
    )


def test_query_matches_substring_search(spark, corpus, corpus_texts):
    items = pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()

    def find_item_ids(text):
        normalized = " ".join(split_words(text))
        return [
            item["item_id"]
            for item in items
            if " ".join(item["text"].split()) in normalized
        ]

    expected = sort_rows((doc_id, find_item_ids(text)) for doc_id, text in corpus_texts)
    assert any(ids for _, ids in expected)
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, corpus), "doc_id", "item_ids"
        )
        == expected
    )


def test_drops_contaminated_documents_and_keeps_edge_case_rows(spark):
    contaminated = [(n, f"{generate_prose(n)} {ORIGINAL_QUESTION}") for n in range(100)]
    contaminated += [
        (100, f"{LONG_TEXT} {ORIGINAL_QUESTION}"),
        (101, BENCHMARK_ITEMS[-1][1]),
        contaminated[0],
    ]
    docs = make_documents_df(spark, [*contaminated, *EDGE_CASE_ROWS])
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(
        clean_docs, "doc_id", "text", "lang", "source"
    ) == sort_rows(EDGE_CASE_ROWS)


def test_empty_benchmark_flags_no_documents(spark):
    flagged_docs = flag_contaminated(
        make_documents_df(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark).limit(0)
    )
    assert collect_sorted_rows(flagged_docs) == [(1, False, [], 0.0, False)]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert benchmark_contamination(spark, empty_corpus).collect() == []
