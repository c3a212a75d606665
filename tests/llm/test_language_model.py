"""Test the suffix tree model against a dictionary-based reference and on held-out texts."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents_df, sort_rows, split_words
from tillstar.llm.language_model import fit_language_model, score_documents
from tillstar.llm.queries import language_model_scores

END_TOKEN = " "


def tokenize(text):
    return [*split_words(text, lower=True), END_TOKEN]


def get_context_token_pairs(text, max_context):
    tokens = [END_TOKEN, *tokenize(text)]
    return [
        (tuple(tokens[max(0, n - max_context) : n]), tokens[n])
        for n in range(1, len(tokens))
    ]


def fit_reference_model(texts, max_context, min_count, smoothing):
    """Fit a reference model and return its `probability` and `is_retained` functions."""
    next_word_counts = defaultdict(Counter)
    for history, word in (
        pair for text in texts for pair in get_context_token_pairs(text, max_context)
    ):
        for start in range(len(history) + 1):
            next_word_counts[history[start:]][word] += 1
    unigram_counts = next_word_counts[()]

    def get_context_stats(context):
        """Return (count, parent probability) per frequent word and for the rest, and the total."""
        counts = next_word_counts[context]
        frequent = {
            w: (n, probability(context[1:], w))
            for w, n in counts.items()
            if n >= min_count
        }
        n_frequent, p_frequent = (
            sum(stats[i] for stats in frequent.values()) for i in (0, 1)
        )
        return frequent, (counts.total() - n_frequent, 1 - p_frequent), counts.total()

    @cache
    def is_retained(context):
        frequent, rest, total = get_context_stats(context)
        g_statistic = 2 * sum(
            n * math.log(n / (total * p)) for n, p in (*frequent.values(), rest) if n
        )
        return bool(frequent) and g_statistic > len(frequent) * math.log(
            unigram_counts.total()
        )

    @cache
    def probability(history, word):
        while history and not is_retained(history):
            history = history[1:]
        if not history:
            return (unigram_counts[word] + 1) / (
                unigram_counts.total() + len(unigram_counts) + 1
            )
        frequent, rest, total = get_context_stats(history)
        count, parent_prob = frequent.get(word, rest)
        smoothed_prob = (count + smoothing * parent_prob) / (total + smoothing)
        return smoothed_prob * probability(history[1:], word) / parent_prob

    return probability, is_retained


def generate_phrases(seed):
    random = Random(seed)
    phrases = [
        "red fox runs",
        "old fox sleeps",
        "a big cat sits",
        "one big cat eats",
        "x",
        "Y",
    ]
    sampled = random.choices([*phrases, f"rare{seed % 90}"], k=random.randrange(12))
    return " ".join(sampled)


def test_scores_use_longest_retained_context(cluster):
    texts = [(n, generate_phrases(n)) for n in range(400)] + [
        (400, "red fox sleeps unheard-of cat")
    ]
    model = fit_language_model(
        make_documents_df(cluster, texts[:300]), min_count=5, smoothing=2.0
    )
    probability, is_retained = fit_reference_model(
        [text for _, text in texts[:300]], 3, 5, 2.0
    )
    assert is_retained(("red", "fox")) and is_retained(("a", "big", "cat"))
    assert not is_retained(("big", "cat")) and not is_retained(("x", "red", "fox"))
    vocabulary = {word for _, text in texts[:300] for word in tokenize(text)} | {
        "unheard-of"
    }
    assert sum(
        probability(("a", "big", "cat"), word) for word in vocabulary
    ) == pytest.approx(1)

    scores = dict(
        collect_sorted_rows(
            score_documents(make_documents_df(cluster, texts), model), "doc_id", "score"
        )
    )
    assert scores == pytest.approx(
        {
            n: sum(
                math.log10(probability(*pair))
                for pair in get_context_token_pairs(text, 3)
            )
            for n, text in texts
        }
    )


def test_broadcast_and_joined_weights_give_the_same_scores(spark):
    texts = [(n, generate_phrases(n)) for n in range(300)]
    docs = make_documents_df(spark, texts)
    model = fit_language_model(docs)
    probability, is_retained = fit_reference_model(
        [text for _, text in texts], 3, 5, 10.0
    )

    def build_expected_row(doc_id, text):
        pairs = get_context_token_pairs(text, 3)
        n_in_context = sum(
            any(is_retained(history[n:]) for n in range(len(history)))
            for history, _ in pairs
        )
        score = sum(math.log10(probability(*pair)) for pair in pairs)
        return doc_id, pytest.approx(score), n_in_context

    for common_share in (0.0, 0.03, 1.0):
        scores = score_documents(docs, model, common_share)
        actual = collect_sorted_rows(scores, "doc_id", "score", "n_in_context")
        assert actual == [build_expected_row(*row) for row in texts]


def test_learns_rare_phrase_in_large_corpus(spark):
    filler_df = spark.range(10, 610).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    phrase_df = spark.range(5).selectExpr("id AS doc_id", "'red fox' AS text")
    model = fit_language_model(filler_df.union(phrase_df), max_context=1)
    assert model.n_tokens > 6_000_000
    for row in score_documents(phrase_df, model).collect():
        assert row.n_in_context == 3 and row.score > row.base_score + 10


def test_query_base_scores_match_add_one_unigram_model(spark, corpus, corpus_texts):
    tokens_by_id = defaultdict(list)
    for doc_id, text in corpus_texts:
        tokens_by_id[doc_id] += tokenize(text)
    held_out = {
        n: n is not None and zlib.crc32(str(n).encode()) % 7 == 2 for n in tokens_by_id
    }
    counts = Counter(
        token
        for n, tokens in tokens_by_id.items()
        if not held_out[n]
        for token in tokens
    )
    total = counts.total()

    def build_expected_row(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            held_out[doc_id],
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score, rel=1e-10),
        )

    actual = collect_sorted_rows(language_model_scores(spark, corpus))
    assert [row[:6] for row in actual] == sort_rows(
        build_expected_row(*pair) for pair in tokens_by_id.items()
    )
    assert sum(row[6] - row[5] for row in actual if row[1] and row[0] in range(200)) > 0


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(make_documents_df(spark, []))
    scores = score_documents(make_documents_df(spark, [(1, "a b"), (2, None)]), model)
    assert collect_sorted_rows(scores) == [
        (1, 3, 0, 0.0, 0.0, 0),
        (2, 1, 0, 0.0, 0.0, 0),
    ]


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert language_model_scores(spark, empty_corpus).collect() == []
