"""Build a probabilistic suffix tree as DataFrames, one level at a time.

An entry at level ``k`` pairs a ``k``-word context, itself an entry at level ``k - 1``, with a word
that repeatedly follows it. Words not listed for a context share its remaining probability mass,
in proportion to their probabilities under its suffix (the context without its first word).

A retained context therefore scales its suffix's prediction by one factor per listed word and one
backoff factor for all others. The product of the factors along a path gives the prediction of the
longest retained context, so a text's log probability is a sum over its n-grams.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    log,
    log10,
)

from tillstar.operators.joins import lookup_join
from tillstar.operators.staging import stage_as_table


class Level(NamedTuple):
    """One tree level. ``entries`` has each entry's ``key``, ``count`` and ``probability``, plus
    ``in_context``, which is true if a non-empty context predicts it.

    ``weights`` has the level's contribution per n-gram occurrence: the log10 factor ``gain``, and
    ``n_in_context``, which is 1 if the n-gram is the shortest retained context of the next token.
    """

    entries: DataFrame
    weights: DataFrame


def build_root_entries(vocabulary: DataFrame, denominator: int) -> DataFrame:
    """Build the unigram (empty context) entries with add-one smoothed probabilities."""
    probability = (col("count") + 1) / denominator
    return vocabulary.withColumns(
        {"probability": probability, "in_context": lit(False)}
    )


def _prune_contexts(
    entries: DataFrame, parent_entries: DataFrame, penalty: float, smoothing: float
) -> DataFrame:
    """Return each retained ``context``, its ``total`` count and ``backoff`` for unlisted words."""
    count = col("count")
    total = col("total")
    listed = col("listed")
    contexts = (
        entries.groupBy("context")
        .agg(
            F.count(lit(1)).alias("n_words"),
            F.sum(count).alias("listed"),
            F.sum("expected").alias("expected"),
            F.sum(count * log(count / col("expected"))).alias("surprise"),
            bool_or("in_context").alias("has_retained_suffix"),
        )
        .join(
            parent_entries.select(col("key").alias("context"), count.alias("total")),
            "context",
        )
    )
    unlisted = total - listed
    unlisted_prob = greatest(1 - col("expected"), lit(1e-15))
    listed_term = col("surprise") - listed * log(total)
    unlisted_term = unlisted * log(greatest(unlisted, lit(1)) / (total * unlisted_prob))
    backoff = log10((unlisted / unlisted_prob + smoothing) / (total + smoothing))
    return contexts.filter(
        2 * (listed_term + unlisted_term) > penalty * col("n_words")
    ).select("context", "total", "has_retained_suffix", backoff.alias("backoff"))


def build_next_level(
    parent_entries: DataFrame, counts: DataFrame, penalty: float, smoothing: float
) -> Level:
    """Build the level below ``parent_entries`` from its materialized n-gram ``counts``.

    A context is retained if its distribution differs enough from its suffix's: its G statistic
    (twice its count times their Kullback-Leibler divergence) must exceed ``penalty`` per listed
    word. Its counts are then smoothed with ``smoothing`` pseudo-counts following the suffix's
    distribution. Partial aggregation and salted joins handle skewed contexts and parents.
    """
    parents = parent_entries.selectExpr(
        "key AS parent", "probability AS expected", "in_context"
    )
    joined_df = stage_as_table(
        lookup_join(counts, {"parent": parents}, spread_by="key").drop("parent")
    )
    retained_df = stage_as_table(
        _prune_contexts(joined_df, parent_entries, penalty, smoothing)
    )

    expected = col("expected")
    total = col("total")
    smoothed = (col("count") + smoothing * expected) / (total + smoothing)
    entries = stage_as_table(
        lookup_join(joined_df, {"context": retained_df}, spread_by="key").select(
            "key",
            "count",
            coalesce(smoothed, expected).alias("probability"),
            (col("in_context") | isnotnull(total)).alias("in_context"),
            # Backoff is added for every occurrence of a context, so subtract it for listed words.
            (log10(smoothed / expected) - col("backoff")).alias("gain"),
        )
    )
    entry_weights = entries.filter(isnotnull("gain")).select(
        "key", "count", "gain", lit(0)
    )
    context_weights = retained_df.selectExpr(
        "context", "total", "backoff", "int(NOT has_retained_suffix)"
    )
    weights = entry_weights.union(context_weights).toDF(
        "key", "count", "gain", "n_in_context"
    )
    return Level(entries.drop("gain"), weights)
