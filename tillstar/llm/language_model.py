"""Text scoring with a word-level probabilistic suffix tree trained on the corpus.

The root of the tree is the unigram distribution with add-one smoothing. The root and every level
below it are tables that grow with the corpus. Texts are scored by joining their n-grams to the
tree's weights; only a bounded number of the most frequent n-grams are looked up map-side.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log10, pmod, xxhash64

from tillstar.filesystem import literal_path
from tillstar.llm.batches import (
    Batches,
    to_list_array,
    make_record_batch,
    slice_batches,
)
from tillstar.llm.key_filter import BloomFilter
from tillstar.llm.ngrams import (
    count_higher_order_ngrams,
    count_words,
    extract_candidate_ngrams,
    tokenize,
)
from tillstar.llm.suffix_tree import build_next_level, build_root_entries
from tillstar.llm.tables import select_texts
from tillstar.operators.frames import get_shuffle_partitions, union_all
from tillstar.operators.joins import lookup_join
from tillstar.operators.staging import new_scratch_path, scratch_scope, stage_as_table

# N-grams with at least this relative frequency are broadcast: at most a million per order, at about
# 40 bytes each. The rest are joined, so the threshold affects cost but never the scores.
_COMMON_SHARE = 1e-6
# Columns summed over a text's n-gram occurrences, and their Spark types.
_SUM_COLUMN_TYPES = {
    "n_known": "long",
    "log_count": "double",
    "gain": "double",
    "n_in_context": "long",
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# At this density the Bloom filters have a false positive rate of about 0.5% and fit in CPU cache.
_KEYS_PER_WORD = 4


@dataclass(frozen=True)
class LanguageModel:
    """N-gram ``weights`` by hash ``key``, with the training token count and vocabulary size.
    ``listed`` holds one Bloom filter per order of the n-grams in the tree, and ``weighted`` is a
    Bloom filter of the higher-order n-grams that have weights."""

    weights: DataFrame
    n_tokens: int
    n_words: int
    listed: Sequence[BloomFilter]
    weighted: BloomFilter


def _unigram_denominator(n_tokens: int, n_words: int) -> int:
    """Return the add-one smoothing denominator, treating all out-of-vocabulary words as one."""
    return n_tokens + n_words + 1


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files as soon as its result is stored.
    Otherwise the shuffle files of all tree levels would accumulate on disk."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def fit_language_model(
    docs: DataFrame, max_context: int = 3, min_count: int = 5, smoothing: float = 10.0
) -> LanguageModel:
    """Fit a model on all rows of ``docs``, with one pass over the texts per tree level.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is
    treated as empty, and duplicate rows are all counted. The vocabulary includes every word. Every
    context followed by the same word at least ``min_count`` times is tested for divergence,
    regardless of corpus size. With an empty corpus, all tokens have probability 1.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    weights_path = new_scratch_path(spark, "language-model")
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        vocabulary = stage_as_table(count_words(texts))
        n_tokens, n_words = vocabulary.selectExpr(
            "ifnull(sum(count), 0)", "count(*)"
        ).first()
        # Bayesian information criterion (BIC) penalty.
        penalty = math.log(max(n_tokens, 1))

        frequent_words = vocabulary.where(col("count") >= min_count)
        entries, listed = (
            build_root_entries(frequent_words, _unigram_denominator(n_tokens, n_words)),
            [],
        )
        partial_weights = vocabulary.selectExpr(
            "*", "0d AS gain", "0 AS n_in_context", "1 AS n_known"
        )
        for _ in range(max_context):
            occurrences = entries.agg(F.sum("count")).first()[0]
            if not occurrences:
                break
            listed.append(BloomFilter(entries.select("key"), _KEYS_PER_WORD))
            counts = stage_as_table(
                count_higher_order_ngrams(texts, listed, occurrences, min_count)
            )
            entries, weights = build_next_level(entries, counts, penalty, smoothing)
            partial_weights = partial_weights.unionByName(
                weights.withColumn("n_known", lit(0))
            )

        sums = (F.sum(name).alias(name) for name in ("n_known", "gain", "n_in_context"))
        partial_weights.groupBy("key").agg(
            F.max("count").alias("count"), *sums
        ).write.parquet(weights_path)

    weights = spark.read.parquet(literal_path(weights_path))
    weighted = BloomFilter(weights.where("n_known = 0").select("key"), _KEYS_PER_WORD)
    return LanguageModel(weights, n_tokens, n_words, listed, weighted)


def _score_common_ngrams(
    common: Broadcast,
    listed: Sequence[BloomFilter],
    weighted: BloomFilter,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Sum each text's broadcast n-gram weights and emit the keys left to join as ``others``."""
    common_weights: pd.DataFrame = common.value
    for batch in slice_batches(batches):
        tokens, token_counts = tokenize(batch["text"])
        positions, keys = extract_candidate_ngrams(tokens, token_counts, listed)
        needs_lookup = np.ones(len(keys), bool)
        needs_lookup[len(tokens.keys) :] = weighted.may_hold(keys[len(tokens.keys) :])
        keys = keys[needs_lookup]
        rows = np.repeat(np.arange(len(batch)), token_counts)[positions[needs_lookup]]
        indices = common_weights.index.get_indexer(keys)
        hits, hit_rows, unmatched_rows = (
            indices[indices >= 0],
            rows[indices >= 0],
            rows[indices < 0],
        )
        unmatched_keys = keys[indices < 0][np.argsort(unmatched_rows, kind="stable")]
        yield make_record_batch(
            doc_id=batch["doc_id"],
            n_tokens=token_counts,
            others=to_list_array(
                unmatched_keys, np.bincount(unmatched_rows, minlength=len(batch))
            ),
            **{
                name: np.bincount(hit_rows, values.to_numpy()[hits], len(batch)).astype(
                    values.dtype
                )
                for name, values in common_weights.items()
            },
        )


def _with_log_count(weights: DataFrame) -> DataFrame:
    return weights.withColumn("log_count", col("n_known") * log10(col("count") + 1))


def _sum_by_document(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in columns))


def _score_rare_ngrams(
    common_scores: DataFrame, weights: DataFrame, n_passes: int
) -> DataFrame:
    """Sum the weights of each document's ``others``. Documents are split over ``n_passes`` equal
    passes so only one pass's n-grams are on disk at a time. Each pass reshuffles the weights.
    """
    spark = common_scores.sparkSession
    # Each task emits one partial sum per document, so divide the tasks among the passes.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // n_passes
    )

    def score_pass(pass_index: int) -> DataFrame:
        pass_docs = common_scores.where(
            pmod(xxhash64("doc_id"), lit(n_passes)) == pass_index
        )
        rare_ngrams = pass_docs.select("doc_id", explode("others").alias("key"))
        joined = lookup_join(
            rare_ngrams, {"key": weights}, spread_by="doc_id"
        ).coalesce(n_partitions)
        return stage_as_table(
            _sum_by_document(_with_log_count(joined), *_SUM_COLUMN_TYPES)
        )

    with _eager_shuffle_cleanup(spark):
        return union_all(map(score_pass, range(n_passes)))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    common_share: float = _COMMON_SHARE,
    n_passes: int = 4,
) -> DataFrame:
    """Score each ``doc_id``. Returns ``n_tokens``, ``n_known`` (in-vocabulary tokens), the text's
    log10 probability under the unigram model (``base_score``) and under each token's longest
    retained context (``score``), and ``n_in_context`` (tokens with a retained context).

    An empty or null text has only the end token. Rows with the same id, including null, are summed.
    N-grams with a training frequency of at least ``common_share`` are scored map-side, and the rest
    by a join that salts the hot keys in ``docs``. Raising ``n_passes`` lowers that join's peak disk
    usage. Neither parameter affects the scores.
    """
    weights = _with_log_count(model.weights)
    is_common = col("count") >= common_share * model.n_tokens
    common = (
        weights.where(is_common)
        .select("key", *_SUM_COLUMN_TYPES)
        .toArrow()
        .to_pandas()
        .set_index("key")
    )
    score_batches = partial(
        _score_common_ngrams,
        docs.sparkSession.sparkContext.broadcast(common),
        model.listed,
        model.weighted,
    )
    sums_ddl = ", ".join(f"{name} {type_}" for name, type_ in _SUM_COLUMN_TYPES.items())
    ddl = f"doc_id long, n_tokens long, others array<long>, {sums_ddl}"
    common_scores = stage_as_table(select_texts(docs).mapInArrow(score_batches, ddl))

    rare_scores = _score_rare_ngrams(
        common_scores, model.weights.where(~is_common), n_passes
    )
    partial_scores = common_scores.drop("others").unionByName(
        rare_scores, allowMissingColumns=True
    )
    totals = _sum_by_document(partial_scores, "n_tokens", *_SUM_COLUMN_TYPES)
    log_denominator = math.log10(_unigram_denominator(model.n_tokens, model.n_words))
    base_score = col("log_count") - col("n_tokens") * log_denominator
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
        "n_in_context",
    )
