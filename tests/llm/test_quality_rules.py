"""Test quality rule metrics against a pure-Python reference, and host-level filtering."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import make_documents_df, sort_rows, generate_prose, split_words
from tillstar.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from tillstar.llm.queries import rule_verdicts
from tillstar.llm.shrinkage import mean_rate, estimate_prior_strength


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def assert_metrics_match(result, texts):
    actual = collect_sorted_rows(result, "doc_id", *METRIC_COLUMNS, "base_failed")
    assert actual == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in texts
    )


def test_query_computes_metrics_for_every_row(spark, corpus, corpus_texts):
    result = rule_verdicts(spark, corpus)
    assert_metrics_match(result, corpus_texts)
    assert result.where("doc_id BETWEEN 0 AND 199 AND kept = base_failed").isEmpty()


def test_repetition_metrics_match_reference_on_random_text(spark):
    random = Random(1)
    fragments = [
        "a ",
        "A ",
        "b\n",
        "a\n",
        " \n",
        "\r\n",
        "#| ",
        "\u00a0",
        "\U0001f431\t",
    ]
    texts = list(
        enumerate("".join(random.choices(fragments, k=n % 130)) for n in range(400))
    )
    assert_metrics_match(
        apply_quality_rules(make_documents_df(spark, texts), col("source")), texts
    )


def test_rejects_host_only_with_sufficient_evidence(cluster):
    counts_by_host = {"farm": (5, 95), "tiny": (1, 2), None: (1, 50), "hot": (900, 50)}
    counts_by_host |= {f"site{n}": (40, n % 8) for n in range(30)}
    good_text, bad_text = generate_prose(1), generate_prose(2).replace(" ", "### ")
    rows = [
        (host, text)
        for host, (n_good, n_bad) in counts_by_host.items()
        for text in [good_text] * n_good + [bad_text] * n_bad
    ]
    docs = make_documents_df(
        cluster, [(n, text, "en", host) for n, (host, text) in enumerate(rows)]
    )
    result = apply_quality_rules(docs, col("source")).toPandas()
    failure_rates = result.groupby("host").host_failure_rate.first()
    assert len(result) == len(rows) and not result.base_failed.any()
    assert (result.kept == (result.host != "farm")).all()
    assert failure_rates["farm"] > 0.85 and 0.1 < failure_rates["tiny"] < 0.5


def test_recovers_beta_prior_mean_and_strength(spark):
    random = Random(1)
    sizes = [random.choice([1, 5, 50, 500]) for _ in range(4000)]
    samples = [(n, random.binomialvariate(n, random.betavariate(4, 16))) for n in sizes]
    groups = make_df(spark, "n int, hits int", samples)
    mean = mean_rate(groups)
    assert mean == pytest.approx(0.2, abs=0.01)
    assert estimate_prior_strength(groups, lit(mean)) == pytest.approx(20, rel=0.25)


def test_empty_corpus_returns_no_verdicts(spark, empty_corpus):
    assert rule_verdicts(spark, empty_corpus).collect() == []
