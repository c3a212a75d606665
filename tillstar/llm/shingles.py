"""Build the shingle sets of a corpus and find the shingles shared between sets.

Documents with identical sets share a ``set_id`` (the set's hash) and are then processed as one.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, size, sort_array

from tillstar.llm.batches import (
    Batches,
    flatten_lists,
    is_run_start,
    to_list_array,
    extract_lowercase_words,
    mix64,
    sizes_to_offsets,
    make_record_batch,
    rolling_hashes,
    slice_batches,
)
from tillstar.llm.key_filter import BloomFilter
from tillstar.llm.tables import select_texts
from tillstar.operators.frames import get_shuffle_partitions
from tillstar.operators.staging import stage_as_table

# Number of shingles one task counts at a time.
_BUCKET_SHINGLES = 1_000_000
# A shingle seen in this many sets is a hot key. It is known to be shared, so it is partitioned by
# set id instead of by shingle. The list is broadcast; it affects partitioning, not results.
_HOT_SETS, _MAX_HOT_SHINGLES = 500, 2**20
# A token's high bits hold the number of sets containing its shingle, so rare shingles sort first.
_ID_BITS, _HOT_RANK = 50, 2**13 - 1

_MEMBER_DDL = (
    "doc_id long, set_id long, n_shingles long, n_probes long, "
    "frequent array<struct<shingle: long, sets: long>>"
)
_PACKED_BUCKET_DDL = (
    "bucket int, set_ids array<long>, sizes array<int>, values array<long>"
)


class _ShingleBatch(NamedTuple):
    """The distinct shingles of each text in a batch, their row indices, and each ``set_id``."""

    shingles: np.ndarray
    rows: np.ndarray
    ids: np.ndarray


def _build_shingle_sets(texts: pa.Array, width: int) -> _ShingleBatch:
    words = extract_lowercase_words(texts)
    remaining = words.remaining()
    starts = np.flatnonzero(
        remaining >= np.repeat(np.minimum(words.counts, width), words.counts)
    )
    shingles = rolling_hashes(
        words.hashes, starts, starts + np.minimum(remaining[starts], width)
    )
    rows = words.rows()[starts]
    for row_shingles in np.split(shingles, np.flatnonzero(is_run_start(rows))):
        row_shingles.sort()
    is_distinct = is_run_start(shingles) | is_run_start(rows)
    shingles = shingles[is_distinct]
    rows = rows[is_distinct]
    prefix_sums = sizes_to_offsets(shingles)[
        np.searchsorted(rows, np.arange(len(texts) + 1))
    ]
    return _ShingleBatch(shingles, rows, mix64(np.diff(prefix_sums)))


def _is_probe(shingles: np.ndarray, fraction: float) -> np.ndarray:
    return shingles.view(np.uint64) >> 48 < fraction * 2**16


def _members(
    width: int, probe_share: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text. The first row of each slice also lists its frequent shingles."""
    for batch in slice_batches(batches):
        sets = _build_shingle_sets(batch["text"], width)
        count = len(batch)
        is_duplicate = pd.Index(sets.ids).duplicated()
        shingles, freqs = np.unique(
            sets.shingles[~is_duplicate[sets.rows]], return_counts=True
        )
        frequent = make_record_batch(shingle=shingles[freqs > 2], sets=freqs[freqs > 2])
        yield make_record_batch(
            doc_id=batch["doc_id"],
            set_id=sets.ids,
            n_shingles=np.bincount(sets.rows, minlength=count),
            n_probes=np.bincount(
                sets.rows[_is_probe(sets.shingles, probe_share)], minlength=count
            ),
            frequent=to_list_array(
                frequent.to_struct_array(), (np.arange(count) == 0) * len(frequent)
            ),
        )


def _pack_by_bucket(
    values: np.ndarray, set_ids: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    """Pack values, already grouped by set id, into one row per bucket. One row per value would
    take several times as much space."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    values = values[order]
    set_ids = set_ids[order]
    buckets = buckets[order]
    run_starts = np.flatnonzero(is_run_start(buckets) | is_run_start(set_ids))
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    run_counts = np.unique(buckets[run_starts], return_counts=True)[1]
    return make_record_batch(
        bucket=bucket_ids.astype(np.int32),
        set_ids=to_list_array(set_ids[run_starts], run_counts),
        sizes=to_list_array(
            np.diff(run_starts, append=len(set_ids)).astype(np.int32), run_counts
        ),
        values=to_list_array(values, sizes),
    )


def _unpack_buckets(parcels: pa.Table) -> Iterator[np.ndarray]:
    return (flatten_lists(parcels[name])[0] for name in ("set_ids", "sizes", "values"))


def _emit_shingle_buckets(
    width: int,
    is_wanted: Callable[[_ShingleBatch], np.ndarray],
    hot: Broadcast,
    buckets: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Yield shingles packed by bucket, deduplicating sets within each task."""
    seen_ids = pd.Index([], dtype=np.int64)
    for batch in slice_batches(batches):
        sets = _build_shingle_sets(batch["text"], width)
        ids = pd.Index(sets.ids)
        is_new = ~ids.duplicated() & ~ids.isin(seen_ids)
        seen_ids = seen_ids.append(ids[is_new])[:_BUCKET_SHINGLES]
        is_selected = is_new[sets.rows] & is_wanted(sets)
        shingles = sets.shingles[is_selected]
        set_ids = sets.ids[sets.rows[is_selected]]
        partition_keys = np.where(
            hot.value.get_indexer(shingles) < 0, shingles, set_ids
        )
        yield _pack_by_bucket(shingles, set_ids, partition_keys % buckets)


def _emit_shared_tokens(hot: Broadcast, buckets: int, parcels: pa.Table) -> pa.Table:
    """Encode one bucket's shared shingles as tokens and rebucket them by set id."""
    ids, sizes, shingles = _unpack_buckets(parcels)
    is_new = np.repeat(~pd.Index(ids).duplicated(), sizes)
    shingles = shingles[is_new]
    set_ids = np.repeat(ids, sizes)[is_new]
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    freqs = counts[codes]
    hot_index = hot.value.get_indexer(shingles)
    ranks = np.where(hot_index < 0, np.minimum(freqs, _HOT_RANK - 1), _HOT_RANK)
    shingle_ids = np.where(
        hot_index < 0, codes * buckets + parcels["bucket"][0].as_py(), hot_index
    )
    tokens = (ranks << _ID_BITS | shingle_ids)[ranks > 1]
    set_ids = set_ids[ranks > 1]
    return pa.table(_pack_by_bucket(tokens, set_ids, set_ids % buckets))


def _group_tokens_by_set(parcels: pa.Table) -> pa.Table:
    ids, sizes, tokens = _unpack_buckets(parcels)
    set_ids = np.repeat(ids, sizes)
    ids, sizes = np.unique(set_ids, return_counts=True)
    return pa.table(
        {"set_id": ids, "tokens": to_list_array(tokens[np.argsort(set_ids)], sizes)}
    )


class ShingleSets:
    """Per-document shingle sets, where a shingle is ``width`` consecutive lowercase words. A
    shorter text is one shingle, and a text without words has none. *Probes* are the sample of
    shingles whose hashes fall in the lowest ``probe_share`` of the hash range.

    ``members`` has one row per document. ``distinct`` has one row per non-empty set, with its
    number of ``copies`` and its ``first_doc_id``.
    """

    def __init__(self, docs: DataFrame, width: int, probe_share: float):
        self._texts = select_texts(docs)
        self._width = width
        self._probe_share = probe_share
        members_df = stage_as_table(
            self._texts.mapInArrow(partial(_members, width, probe_share), _MEMBER_DDL)
        )
        self.members = members_df.select("doc_id", "set_id", "n_shingles")
        self.distinct = stage_as_table(
            members_df.where("n_shingles > 0")
            .groupBy("set_id", "n_shingles", "n_probes")
            .agg(F.count(lit(1)).alias("copies"), F.min("doc_id").alias("first_doc_id"))
        )
        hot_shingles_df = (
            members_df.select(inline("frequent"))
            .groupBy("shingle")
            .agg(F.sum("sets").alias("sets"))
            .where(col("sets") >= _HOT_SETS)
            .orderBy(desc("sets"), "shingle")
            .limit(_MAX_HOT_SHINGLES)
        )
        hot = pd.Index(hot_shingles_df.toArrow().sort_by("sets")["shingle"].to_numpy())
        self._hot = docs.sparkSession.sparkContext.broadcast(hot)

    def shared_probes(self) -> DataFrame:
        """Count shared probes as ``n_shared`` for each ``set_id`` that shares at least one."""
        fraction = self._probe_share
        total = self.distinct.agg(F.sum("n_probes")).first()[0]
        shared = self._shared(lambda sets: _is_probe(sets.shingles, fraction), total)
        return shared.select("set_id", size("tokens").alias("n_shared"))

    def shared_tokens(self, candidates_df: DataFrame) -> DataFrame:
        """Return ``tokens`` for a subset of ``distinct``: one integer per shingle that may also
        occur in another candidate set. Tokens follow a global order, rarest first."""
        bloom = BloomFilter(candidates_df.select("set_id"))
        total = self.distinct.where(bloom.lets_through(col("set_id"))).agg(
            F.sum("n_shingles")
        )
        shared = self._shared(
            lambda sets: bloom.may_hold(sets.ids)[sets.rows], total.first()[0]
        )
        return shared.withColumn("tokens", sort_array("tokens"))

    def _shared(
        self, is_wanted: Callable[[_ShingleBatch], np.ndarray], total: int | None
    ) -> DataFrame:
        hot = self._hot
        num_partitions = get_shuffle_partitions(self._texts.sparkSession)
        buckets = num_partitions * math.ceil(
            (total or 1) / (num_partitions * _BUCKET_SHINGLES)
        )

        def group_by_bucket(parcels: DataFrame) -> GroupedData:
            return parcels.repartitionById(num_partitions, "bucket").groupBy("bucket")

        emit_shingles = partial(
            _emit_shingle_buckets, self._width, is_wanted, hot, buckets
        )
        tokens_df = group_by_bucket(
            self._texts.mapInArrow(emit_shingles, _PACKED_BUCKET_DDL)
        ).applyInArrow(
            lambda parcels: _emit_shared_tokens(hot, buckets, parcels),
            _PACKED_BUCKET_DDL,
        )
        return group_by_bucket(tokens_df).applyInArrow(
            _group_tokens_by_set, "set_id long, tokens array<long>"
        )
