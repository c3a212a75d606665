"""Rule-based document quality checks, and rejection of hosts with high failure rates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillstar.llm.expressions import let
from tillstar.llm.shrinkage import (
    mean_rate,
    estimate_prior_strength,
    posterior_mean_rate,
)
from tillstar.llm.tables import select_texts
from tillstar.operators.joins import lookup_join
from tillstar.operators.staging import stage, stage_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """A document that violates either of the first two thresholds is rejected. Violating any of the
    first four counts as a failure for its host, which is rejected above ``max_host_failure_rate``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicates
    adjacent, which avoids an all-pairs comparison."""
    offsets = range(_WINDOW_WORDS)

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(" ", *(words[start + offset] for offset in offsets))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                get(ngrams, index + delta)["phrase"] for delta in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        return F.filter(ngrams, is_duplicate)["start"]

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    duplicate_starts = let(
        sort_array(transform(starts, build_ngram)), find_duplicate_starts
    )
    covered = flatten(
        transform(
            duplicate_starts,
            lambda start: array(*(start + offset for offset in offsets)),
        )
    )
    return when(size(words) > _WINDOW_WORDS, size(array_distinct(covered))).otherwise(0)


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
    }
    metric_columns = (
        metric.cast("long").alias(name) for name, metric in metrics.items()
    )
    return tokenized.select("doc_id", "host", *metric_columns)


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


def _with_failure_flags(metrics: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    too_short = col("n_words") < thresholds.min_words
    base_failed = too_short | _exceeds_percent(
        "n_repeat_words", thresholds.max_repeat_percent, "n_words"
    )
    any_failed = (
        base_failed
        | _exceeds_percent("n_symbols", thresholds.max_symbol_percent, "word_chars")
        | _exceeds_percent("n_dup_lines", thresholds.max_dup_line_percent, "n_lines")
    )
    return metrics.withColumns({"base_failed": base_failed, "any_failed": any_failed})


def _host_failure_rates(checked: DataFrame) -> DataFrame:
    host_stats = stage(
        checked.filter(isnotnull("host"))
        .groupBy("host")
        .agg(count(lit(1)).alias("n"), count_if("any_failed").alias("hits"))
    )
    prior_mean = lit(mean_rate(host_stats))
    rate = posterior_mean_rate(
        col("hits"),
        col("n"),
        prior_mean,
        estimate_prior_strength(host_stats, prior_mean),
    )
    return host_stats.select("host", rate.alias("host_failure_rate"))


def apply_quality_rules(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute quality metrics and host failure rates, and flag whether each document is ``kept``.

    The result has one row per input row, including duplicates and null ids:

    * ``n_words`` and the counts of code points in those words, symbols, duplicate lines, and
      words covered by repeated trigrams;
    * ``base_failed`` if the text is too short (including empty) or too repetitive;
    * ``host_failure_rate``: the fraction of the host's documents that fail a rule, shrunk toward a
      beta prior fitted to all hosts, so that a small site is not rejected over two bad pages;
    * ``kept`` unless ``base_failed`` or ``host_failed`` is set. A null host has no rate and never
      fails.

    The text is read once and never shuffled. Partial aggregation handles hosts of any size, and
    their failure rates are joined back to the documents with a broadcast or salted join.
    """
    checked = stage_as_table(
        _with_failure_flags(
            _compute_text_metrics(select_texts(docs, host=host)), thresholds
        )
    )
    with_host_rates = lookup_join(
        checked, {"host": _host_failure_rates(checked)}, spread_by="doc_id"
    )
    host_failed = coalesce(
        col("host_failure_rate") > thresholds.max_host_failure_rate, lit(False)
    )
    return with_host_rates.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (~col("base_failed") & ~host_failed).alias("kept"),
        "host",
        "host_failure_rate",
        host_failed.alias("host_failed"),
    )
