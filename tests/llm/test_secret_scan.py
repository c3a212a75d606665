"""Test secret scanning against reference regular expressions. All credentials are synthetic."""

import math
import re
import string
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, sha256
from tillstar.llm.queries import secret_findings
from tillstar.llm.secret_scan import (
    ALLOW_LIST,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zk2Lw9XcV4bN8mR1tY6uHs"


def reference_secrets(text):
    findings = [
        (*match.span(), kind)
        for kind, (regex, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[0])


def scan_texts(spark, texts, **options):
    scanned = scan_secrets(make_documents_df(spark, enumerate(texts)), **options)
    return [
        [tuple(secret) for secret in secrets]
        for _, secrets in collect_sorted_rows(scanned)
    ]


def test_query_returns_counts_and_digests_for_known_patterns(
    spark, corpus, corpus_texts
):
    def build_expected_row(doc_id, text):
        findings = reference_secrets(text)
        counts = Counter(kind for *_, kind in findings)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in findings
        )
        return (
            doc_id,
            *(counts[kind] for kind in SECRET_PATTERNS),
            sha256(serialized_spans),
        )

    actual = collect_sorted_rows(secret_findings(spark, corpus))
    assert [row[:5] for row in actual] == sort_rows(
        build_expected_row(*row) for row in corpus_texts
    )
    for *_, digest, spans, _ in actual:
        assert (
            sha256(",".join(s for s in spans.split(",") if "entropy" not in s))
            == digest
        )


def test_detects_known_patterns_in_random_text(spark):
    random = Random(1)
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "\U0001f431",
    ]
    fragments += ["AKIA", "ABCD1234", "deadbeef", "0123456789ab", "x", "é"]
    texts = ["".join(random.choices(fragments, k=300)) for _ in range(200)]
    texts += ["token=token:abcdefgh", "secret: abcde", "é token=abcdef " * 20_000]
    actual = [
        [s for s in secrets if s[2] in SECRET_PATTERNS]
        for secrets in scan_texts(spark, texts)
    ]
    assert actual == [reference_secrets(text) for text in texts]
    assert {kind for secrets in actual for *_, kind in secrets} == set(SECRET_PATTERNS)


def test_max_window_entropy_matches_brute_force(spark):
    def reference_max_entropy(value, size=20):
        windows = (
            Counter(value[i : i + size]).values() for i in range(len(value) - size + 1)
        )
        return max(
            (sum(n / size * math.log2(size / n) for n in w) for w in windows), default=0
        )

    random = Random(1)
    alphabets = ["a", "ab", string.hexdigits, string.ascii_letters + "+/_-"]
    values = [
        "".join(random.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (5, 20, 21, 300)
    ]
    df = make_df(spark, "value string", zip(values))
    actual = dict(
        df.select("value", max_window_entropy(col("value"), lit(20))).collect()
    )
    assert actual == pytest.approx(
        {value: reference_max_entropy(value) for value in values}, abs=1e-9
    )


def test_detects_random_strings_using_per_charset_entropy_thresholds(spark):
    expected_kinds = {
        "9F3A7C1E5B0D8246ACE1": "entropy_hex",
        "k3x9q7w1z5m8p2v6b4n0": "entropy_base36",
        RANDOM_KEY: "entropy_base64",
        "z" * 200 + RANDOM_KEY + "z" * 200: "entropy_base64",
    }
    actual = scan_texts(spark, [f"clé {value}." for value in expected_kinds])
    assert actual == [
        [(4, 4 + len(value), kind)] for value, kind in expected_kinds.items()
    ]


def test_ignores_words_identifiers_and_allow_listed_strings(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean getUserByIdAndQuickZoom",
        "docs/how-to-walk-a-very-big-dog-2024 MAX_RETRY_BACKOFF_WINDOW_V2",
        "3f2b8c1e-9a47-4d06-b5e3-7c1a0f9d2e84",
        f"sha512-{RANDOM_KEY} {RANDOM_KEY}EXAMPLE",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1 9182736450918273645091",
    ]
    assert scan_texts(spark, benign_texts) == [[]] * len(benign_texts)


def test_allow_list_does_not_suppress_known_patterns(spark):
    actual = scan_texts(
        spark, [RANDOM_KEY, f"token={RANDOM_KEY}"], allow_list=[*ALLOW_LIST, "^q7Z"]
    )
    assert actual == [[], [(0, 30, "assign")]]


def test_redacts_overlapping_secrets_and_preserves_other_text(spark):
    text_with_secrets = (
        f"\U0001f431 token = '{'5e8f0a3c9b1d7246' * 2}' and {RANDOM_KEY}"
    )
    docs = make_documents_df(spark, [(1, text_with_secrets), *EDGE_CASE_ROWS])
    redacted = redact_secrets(docs, "#")
    assert redacted.columns == docs.columns
    expected = [(1, "\U0001f431 #' and #"), *(row[:2] for row in EDGE_CASE_ROWS)]
    assert collect_sorted_rows(redacted, "doc_id", "text") == sort_rows(expected)


def test_empty_corpus_returns_no_findings(spark, empty_corpus):
    assert secret_findings(spark, empty_corpus).collect() == []
