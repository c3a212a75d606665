"""Extraction of hashed word n-grams, and exact counting of the frequent ones.

A higher-order n-gram is built from two shorter ones: its *context*, which drops the last word, and
its *parent*, which drops the first. It cannot be more frequent than either, so candidates of each
order are generated only where both pass the Bloom filter of the previous order (Apriori pruning).
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    Batches,
    flatten_lists,
    is_run_start,
    to_list_array,
    extract_lowercase_words,
    mix64,
    sizes_to_offsets,
    make_record_batch,
    slice_batches,
)
from tillstar.llm.key_filter import BloomFilter
from tillstar.operators.frames import get_shuffle_partitions

# Hash of the end-of-text token.
_END_TOKEN = 0
# Number of n-grams a task buffers before emitting partial counts; also the target bucket size.
_COUNT_BUFFER_SIZE = 2_000_000
_PARTIAL_COUNTS_DDL = (
    "bucket int, contexts array<long>, parents array<long>, counts array<int>"
)


class NGrams(NamedTuple):
    """N-grams of one order: the positions of their last tokens (``places``) and their hashes."""

    places: np.ndarray
    keys: np.ndarray


def tokenize(texts: pa.Array) -> tuple[NGrams, np.ndarray]:
    """Return the concatenated tokens and each text's token count, including its end token."""
    words = extract_lowercase_words(texts)
    keys = np.insert(words.hashes, np.cumsum(words.counts), _END_TOKEN)
    return NGrams(np.arange(len(keys)), keys), words.counts + 1


def _ngram_key(contexts: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts + 1) + parents)


def _iter_higher_order_ngrams(
    tokens: NGrams, token_counts: np.ndarray, listed: Sequence[BloomFilter]
) -> Iterator[tuple[NGrams, np.ndarray, np.ndarray]]:
    """For each Bloom filter, yield the n-grams of the next order with their contexts and parents.

    The first word of a text has only the end token as its context.
    """
    is_text_start = np.zeros(len(tokens.keys), bool)
    is_text_start[sizes_to_offsets(token_counts)[:-1]] = True
    ngrams = tokens
    for depth, bloom_filter in enumerate(listed):
        in_filter = bloom_filter.may_hold(ngrams.keys)
        positions = ngrams.places[in_filter]
        keys = ngrams.keys[in_filter]
        is_adjacent = np.diff(positions, prepend=-2) == 1
        selected = np.flatnonzero(
            np.where(is_text_start[positions], depth == 0, is_adjacent)
        )
        positions = positions[selected]
        parents = keys[selected]
        contexts = np.where(is_text_start[positions], _END_TOKEN, keys[selected - 1])
        ngrams = NGrams(positions, _ngram_key(contexts, parents))
        yield ngrams, contexts, parents


def extract_candidate_ngrams(
    tokens: NGrams, token_counts: np.ndarray, listed: Sequence[BloomFilter]
) -> NGrams:
    """Return the unigrams, then the longer n-grams whose context and parent pass ``listed``."""
    by_order = [
        tokens,
        *(
            ngrams
            for ngrams, *_ in _iter_higher_order_ngrams(tokens, token_counts, listed)
        ),
    ]
    return NGrams(*map(np.concatenate, zip(*by_order)))


def _buffer_columns(
    chunks: Iterator[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small column chunks into batches large enough to aggregate efficiently."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk[0])
        if n_rows >= _COUNT_BUFFER_SIZE:
            yield [*map(np.concatenate, zip(*buffer))]
            buffer, n_rows = [], 0
    if n_rows:
        yield [*map(np.concatenate, zip(*buffer))]


def _count_words_in_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for [keys] in _buffer_columns(
        [tokenize(batch["text"])[0].keys] for batch in slice_batches(batches)
    ):
        keys, counts = np.unique(keys, return_counts=True)
        yield make_record_batch(key=keys, count=counts)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each token by its hash ``key``."""
    partial_counts = texts.mapInArrow(_count_words_in_batches, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct key, in key order."""
    order = np.argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    return order[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _compute_partial_counts(
    listed: Sequence[BloomFilter], buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts as one row of arrays per bucket, far smaller than a row per n-gram."""

    def extract_longest_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        *_, (ngrams, contexts, parents) = _iter_higher_order_ngrams(
            *tokenize(batch["text"]), listed
        )
        return ngrams.keys, contexts, parents

    for keys, contexts, parents in _buffer_columns(
        map(extract_longest_ngrams, slice_batches(batches))
    ):
        indices, counts = _sum_counts_by_key(keys, np.ones(len(keys), np.int8))
        # Buckets are key ranges, so the counts are already sorted by bucket.
        bucket_ids = ((keys[indices] >> 32) + 2**31) * buckets >> 32
        nonempty_buckets, sizes = np.unique(
            bucket_ids.astype(np.int32), return_counts=True
        )
        yield make_record_batch(
            bucket=nonempty_buckets,
            contexts=to_list_array(contexts[indices], sizes),
            parents=to_list_array(parents[indices], sizes),
            counts=to_list_array(counts.astype(np.int32), sizes),
        )


def _aggregate_frequent_ngrams(min_count: int, partial_counts: pa.Table) -> pa.Table:
    contexts, parents, counts = (
        flatten_lists(column)[0] for column in partial_counts.columns[1:]
    )
    keys = _ngram_key(contexts, parents)
    indices, counts = _sum_counts_by_key(keys, counts)
    indices = indices[counts >= min_count]
    counts = counts[counts >= min_count]
    return pa.table(
        [keys[indices], contexts[indices], parents[indices], counts],
        names=["key", "context", "parent", "count"],
    )


def count_higher_order_ngrams(
    texts: DataFrame, listed: Sequence[BloomFilter], occurrences: int, min_count: int
) -> DataFrame:
    """Return ``key``, ``context``, ``parent`` and ``count`` for each n-gram of order
    ``len(listed) + 1`` that occurs at least ``min_count`` times.

    ``listed`` holds a Bloom filter of the frequent n-grams of each lower order. The filters are
    only an optimisation: false positives cannot reach ``min_count``. ``occurrences``, the total
    count of the last filter's n-grams, sets the number of buckets so that bucket size does not grow
    with the corpus. Even a very frequent n-gram is emitted only once per buffer flush.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    buckets = n_partitions * max(
        1, math.ceil(occurrences / (n_partitions * _COUNT_BUFFER_SIZE))
    )
    return (
        texts.mapInArrow(
            partial(_compute_partial_counts, tuple(listed), buckets),
            _PARTIAL_COUNTS_DDL,
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda partial_counts: _aggregate_frequent_ngrams(
                min_count, partial_counts
            ),
            "key long, context long, parent long, count long",
        )
    )
