"""Detect and redact credentials using known patterns and entropy thresholds."""

import math
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    instr,
    isnotnull,
    length,
    lit,
    log,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillstar.llm.expressions import span_gaps, let, running_sums, span, substrings
from tillstar.llm.tables import text_or_empty, select_texts


class SecretPattern(NamedTuple):
    """A known secret format. Capture ``group`` must have at least ``min_chars`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_chars: int = 0


class CharacterClass(NamedTuple):
    """A candidate matching ``regex`` is a secret if any ``window`` consecutive characters reach
    ``min_bits`` of entropy. Thresholds vary because smaller alphabets have a lower maximum.
    """

    kind: str
    regex: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# The first matching class applies. Strings of only digits or only same-case letters match none.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", r"(?i)^(?=.*\d)(?=.*[a-f])[0-9a-f]+$", 20, 3.0),
    CharacterClass(
        "entropy_base36", r"^(?=.*\d)(?=.*\D)([0-9a-z]+|[0-9A-Z]+)$", 20, 3.5
    ),
    CharacterClass("entropy_base64", r"^(?=.*[a-z])(?=.*[A-Z\d])", 20, 3.7),
)

# Known false positives: strings that may have high entropy but are not secrets.
ALLOW_LIST = (
    # UUIDs and integrity hashes
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    # placeholders and alphabets
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
    # words, identifiers made of words, and paths
    r"^(?:[A-Z]?[a-z]{3,}+|[A-Z][a-z]{2}|[A-Z]{3,}+(?![a-z])|A[st]|By|I[dns]|O[fnr]|To"
    r"|\d{1,4}+(?![a-z])|[_/+-])++$",
    r"^[_/-]*+(?:(?:[A-Z]?[a-z]++\d{0,4}+|[A-Z]++|\d++)(?:[_/-]++|$))++$",
)

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Java regex checks individually listed characters with one bitmap lookup, but ranges sequentially.
_CANDIDATE_PATTERN = f"[{re.escape(_ALPHABET)}]{{{min(char_class.window for char_class in CHARACTER_CLASSES)},}}+"


def max_window_entropy(value: Column, window: Column) -> Column:
    """Return the maximum Shannon entropy, in bits, of any ``window`` consecutive characters of
    ``value``, or 0 if it is shorter than the window.

    A window's entropy is ``log2(window) - sum(c * log2(c)) / window`` over its character counts.
    Each slide updates two counts and thus two terms. The window starts full of padding symbol 0.
    """

    def entropy_term(count: Column) -> Column:
        return count * log(greatest(count, lit(1))) / math.log(2)

    def make_state(counts: Column, terms: Column, peak: Column) -> Column:
        return struct(counts.alias("counts"), terms.alias("terms"), peak.alias("peak"))

    def update_count(acc: Column, symbol: Column, delta: int) -> Column:
        count = acc["counts"][symbol]
        counts = transform(
            acc["counts"], lambda old, i: when(i == symbol, old + delta).otherwise(old)
        )
        return make_state(
            counts,
            acc["terms"] - entropy_term(count) + entropy_term(count + delta),
            acc["peak"],
        )

    def update_peak(acc: Column) -> Column:
        entropy = when(acc["counts"][0] == 0, log2(window) - acc["terms"] / window)
        return make_state(acc["counts"], acc["terms"], greatest(acc["peak"], entropy))

    def scan_windows(symbols: Column) -> Column:
        def slide_window(acc: Column, pos: Column) -> Column:
            after_removal = update_count(
                acc, coalesce(get(symbols, pos - window), lit(0)), -1
            )
            return let(
                let(after_removal, lambda state: update_count(state, symbols[pos], 1)),
                update_peak,
            )

        initial_counts = array_prepend(array_repeat(lit(0), len(_ALPHABET)), window)
        positions = transform(symbols, lambda _, pos: pos)
        return aggregate(
            positions,
            make_state(initial_counts, entropy_term(window), lit(0.0)),
            slide_window,
        )["peak"]

    symbol_ids = transform(split(value, ""), lambda char: instr(lit(_ALPHABET), char))
    return let(symbol_ids, scan_windows)


def _classify_by_entropy(candidate: Column, allow_list: Sequence[str]) -> Column:
    """Return a candidate's secret kind based on its entropy, or null if it is not a secret."""
    class_matches = (
        when(
            candidate.rlike(char_class.regex),
            struct(
                *(
                    lit(value).alias(name)
                    for name, value in char_class._asdict().items()
                )
            ),
        )
        for char_class in CHARACTER_CLASSES
    )
    is_allowed = lit(False)
    for regex in allow_list:
        is_allowed |= candidate.rlike(regex)

    def classify(char_class: Column) -> Column:
        is_high_entropy = (
            max_window_entropy(candidate, char_class["window"])
            >= char_class["min_bits"]
        )
        return when(
            isnotnull(char_class) & ~is_allowed & is_high_entropy, char_class["kind"]
        )

    return let(coalesce(*class_matches), classify)


def _make_pattern_classifier(pattern: SecretPattern) -> Callable[[Column], Column]:
    def classify(match: Column) -> Column:
        value = regexp_extract(match, pattern.regex, pattern.group)
        return when(length(value) >= pattern.min_chars, pattern.kind)

    return classify


def _find_match_spans(
    text: Column, regex: str, classify: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches with a non-null kind.

    End offsets are cumulative sums of the lengths of the matches and the gaps between them. The
    second regex pass, which finds the gaps, runs only on texts with a finding.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + match["size"]
        )
        spans = zip_with(
            matches,
            running_sums(lengths),
            lambda match, end: span(end - match["size"], end, kind=match["kind"]),
        )
        findings = F.filter(spans, lambda match_span: isnotnull(match_span["kind"]))
        return when(exists(matches["kind"], isnotnull), findings).otherwise(array())

    def describe_match(match: Column) -> Column:
        return struct(length(match).alias("size"), classify(match).alias("kind"))

    return let(
        transform(regexp_extract_all(text, lit(regex), 0), describe_match),
        compute_spans,
    )


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the secrets in a non-null text as ``start``, ``end`` (in code points) and ``kind``.

    Spans are sorted by start, then by kind in the order declared above. Different kinds may
    overlap. The allow-list only suppresses entropy findings; known patterns are always reported.
    """
    findings = concat(
        *(
            _find_match_spans(text, pattern.regex, _make_pattern_classifier(pattern))
            for pattern in PATTERNS
        ),
        _find_match_spans(
            text,
            _CANDIDATE_PATTERN,
            lambda candidate: _classify_by_entropy(candidate, allow_list),
        ),
    )
    with_sort_keys = transform(
        findings, lambda x, i: struct(x["start"], i, x.alias("found"))
    )
    return sort_array(with_sort_keys)["found"]


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` from ``find_secret_spans``; an empty text has none.

    Each row is scanned independently, regardless of its id, without a shuffle.
    """
    return select_texts(docs).select(
        "doc_id", find_secret_spans(col("text"), allow_list).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each range of ``text`` covered by secrets with a single ``marker``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    text = col("text")

    def redact(secrets: Column) -> Column:
        clean_segments = substrings(text, span_gaps(secrets, length(text)))
        return when(size(secrets) > 0, array_join(clean_segments, marker)).otherwise(
            text
        )

    return docs.withColumn(
        "text", let(find_secret_spans(text_or_empty(), allow_list), redact)
    )
