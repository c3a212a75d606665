"""Test sentence span deduplication against a sequential reference implementation."""

import re
from itertools import accumulate
from random import Random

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
from tillstar.llm.queries import deduplicated_texts
from tillstar.llm.sentence_dedup import SpanConfig, remove_repeated_passages


def reference_sentences(text):
    sentences = []
    for line in text.split("\n"):
        sentences.append([])
        for word in split_words(line):
            sentences[-1].append(word)
            if re.search(r"""[.!?]["')\]]?\Z""", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


def reference_spans(sentences, config):
    def find_shortest_span(index, step):
        span, n_words = [], 0
        while 0 <= index < len(sentences):
            span = [*span, index]
            n_words = n_words + len(sentences[index])
            index = index + step
            if n_words >= (
                config.min_words
                if len(span) >= config.sentences
                else config.enough_words
            ):
                return tuple(sorted(span))
        return ()

    return sorted(
        {find_shortest_span(n, step) for n in range(len(sentences)) for step in (1, -1)}
        - {()}
    )


def reference_word_ranges(text, config):
    sentences = reference_sentences(text)
    byte_lengths = [len(word.encode()) for word in split_words(text)]
    bounds = [0, *accumulate(map(len, sentences))]
    sentence_ranges = {
        (bounds[span[0]], bounds[span[-1] + 1])
        for span in reference_spans(sentences, config)
    }
    fallback_starts = {
        max(
            range(n, n + config.passage_words - config.enough_words + 1),
            key=byte_lengths.__getitem__,
        )
        for n in range(len(byte_lengths) - config.passage_words + 1)
        if not any(
            n < start and end < n + config.passage_words
            for start, end in sentence_ranges
        )
    }
    return sorted(
        sentence_ranges
        | {(start, start + config.enough_words) for start in fallback_starts}
    )


def reference_deduplicated_words(texts, config):
    """Yield (doc_id, words) with duplicate spans removed. IDs must be unique and ascending."""
    seen = set()
    for doc_id, text in texts:
        all_words, removed = tuple(split_words(text)), set()
        for start, end in reference_word_ranges(text, config):
            removed.update(range(start, end) if all_words[start:end] in seen else ())
            seen.add(all_words[start:end])
        yield doc_id, [word for n, word in enumerate(all_words) if n not in removed]


def collect_words(df):
    return [
        (doc_id, split_words(text))
        for doc_id, text in collect_sorted_rows(df, "doc_id", "text")
    ]


def test_query_matches_sequential_deduplication_in_id_order(
    spark, corpus, corpus_texts
):
    sample = sorted(row for row in corpus_texts if row[0] in range(200))
    result = deduplicated_texts(spark, corpus).filter("doc_id BETWEEN 0 AND 199")
    assert collect_words(result) == list(
        reference_deduplicated_words(sample, SpanConfig())
    )


@pytest.mark.parametrize("passage_words", [8, 12, 1000])
def test_deduplicates_spans_of_short_and_long_sentences(cluster, passage_words):
    random = Random(1)
    config = SpanConfig(min_words=5, enough_words=8, passage_words=passage_words)
    fragments = [
        "A. ",
        "b! ",
        'c d?" ',
        "e f g\n",
        "\n",
        "h i j k l m n. ",
        "é \t",
        "3.5 ",
    ]
    texts = list(
        enumerate("".join(random.choices(fragments, k=n % 25)) for n in range(300))
    )
    result = remove_repeated_passages(make_documents_df(cluster, texts[::-1]), config)
    assert collect_words(result) == list(reference_deduplicated_words(texts, config))


def test_keeps_only_first_occurrence_of_frequent_passage(cluster):
    passage = generate_prose("shared é", sentences=2, sentence_words=26)
    rows = [
        (n, f"{generate_prose(n)}\n{passage * (n % 3 == 1)}\n{generate_prose(-n - 1)}")
        for n in range(300)
    ]
    expected = [
        (
            (n, text, 0)
            if n % 3 != 1 or n == 1
            else (n, text.replace(passage, ""), len(passage))
        )
        for n, text in rows
    ]
    assert (
        collect_sorted_rows(remove_repeated_passages(make_documents_df(cluster, rows)))
        == expected
    )


def test_deduplicates_long_passages_regardless_of_sentence_boundaries(spark):
    rows, passages = [], {}
    for n in range(120):
        sentence_ends = Random(n).sample(range(51), n % 6)
        passage = " ".join(
            word + "." * (i in sentence_ends) for i, word in enumerate(words(n, 51))
        )
        for doc_id in (n, 1000 + n):
            prefix, suffix = (" ".join(words((doc_id, side), 40)) for side in "ab")
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
            passages[doc_id] = prefix, passage, suffix

    for doc_id, text, _ in collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows))
    ):
        prefix, passage, suffix = passages.pop(doc_id)
        assert text.startswith(prefix) and text.endswith(suffix)
        n_removed = 40 + 51 + 40 - len(split_words(text))
        if doc_id < 1000:
            assert passage in text and n_removed == 0
        else:
            assert n_removed >= SpanConfig().min_words
    assert not passages


def test_config_rejects_span_longer_than_passage():
    with pytest.raises(ValueError, match="fit"):
        SpanConfig(enough_words=60)


def test_preserves_edge_case_rows_and_empties_their_duplicates(spark):
    duplicates = [(950, EDGE_CASE_ROWS[6][1]), (None, EDGE_CASE_ROWS[8][1])]
    expected = [(doc_id, text or "", 0) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected += [(doc_id, "", len(text)) for doc_id, text in duplicates]
    result = remove_repeated_passages(
        make_documents_df(spark, [*duplicates, *EDGE_CASE_ROWS])
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_empty_corpus_returns_no_texts(spark, empty_corpus):
    assert deduplicated_texts(spark, empty_corpus).collect() == []
