"""Detect benchmark items in documents, even if their numbers, names and units were changed.

Documents and items are converted to templates and joined on window hashes. Matching windows with
the same offset between document and item position form an *alignment*. An alignment counts only
if its slot substitutions are consistent: "Ann" always maps to one value, and nothing else to it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
)

from tillstar.llm.batches import Batches, make_record_batch, slice_batches
from tillstar.llm.key_filter import BloomFilter
from tillstar.llm.selection import apply_filter_decisions
from tillstar.llm.tables import text_or_empty, select_texts
from tillstar.llm.templates import Templates, extract_templates
from tillstar.operators.joins import left_join, lookup_join
from tillstar.operators.staging import stage_as_table

_WINDOW_DDL = "key long, position long, fillers array<long>"


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds. A document contains an item if consistent windows cover at least
    ``min_words`` of the item's words, or a ``min_coverage`` fraction of them. Items shorter than
    ``window`` must match in full; those under ``min_item_words`` are skipped as too generic.
    """

    window: int = 8
    min_words: int = 13
    min_coverage: float = 0.8
    min_item_words: int = 5
    min_consistency: float = 0.75


def _build_window_columns(templates: Templates, starts: np.ndarray, width: int) -> dict:
    """Return the ``position`` of each window in its text and its slot values (``fillers``)."""
    return {
        "position": templates.words.positions()[starts],
        "fillers": templates.fillers(starts, width),
    }


def _extract_item_windows(
    rule: MatchRule, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        templates = extract_templates(batch["text"])
        row_indices = templates.words.rows()
        word_counts = templates.words.counts
        widths = np.minimum(word_counts, rule.window)[row_indices]
        for width in range(min(rule.min_item_words, rule.window), rule.window + 1):
            starts = np.flatnonzero(
                (widths == width) & (templates.words.remaining() >= width)
            )
            yield make_record_batch(
                item_id=batch["item_id"].take(row_indices[starts]),
                item_words=word_counts[row_indices[starts]],
                key=templates.window_keys(starts, width),
                **_build_window_columns(templates, starts, width),
            )


def _extract_document_windows(
    widths: Sequence[int], wanted: BloomFilter, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        templates = extract_templates(batch["text"])
        for width in widths:
            starts = np.flatnonzero(templates.words.remaining() >= width)
            keys = templates.window_keys(starts, width)
            may_match = wanted.may_hold(keys)
            yield make_record_batch(
                doc_id=batch["doc_id"].take(templates.words.rows()[starts[may_match]]),
                key=keys[may_match],
                **_build_window_columns(templates, starts[may_match], width),
            )


def _width(rule: MatchRule) -> Column:
    return least("item_words", lit(rule.window))


def _match_windows(docs: DataFrame, benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Join each document window to every ``item`` window with the same template."""
    # Names are undetectable in all-lowercase or all-uppercase copies, so also index a lowercased
    # variant of each item, which has no name slots.
    text_variants = explode(array(text_or_empty(), lower(text_or_empty())))
    item_windows = stage_as_table(
        benchmark.select(
            col("item_id").cast("long"), text_variants.alias("text")
        ).mapInArrow(
            partial(_extract_item_windows, rule),
            f"item_id long, item_words long, {_WINDOW_DDL}",
        )
    )
    widths = item_windows.agg(collect_set(_width(rule))).first()[0]
    extract_windows = partial(
        _extract_document_windows, widths, BloomFilter(item_windows.select("key"))
    )
    doc_windows = stage_as_table(
        select_texts(docs).mapInArrow(extract_windows, f"doc_id long, {_WINDOW_DDL}")
    )
    occurrences = collect_set(
        struct("item_id", "item_words", "position", "fillers")
    ).alias("uses")
    matched = lookup_join(
        doc_windows,
        {"key": item_windows.groupBy("key").agg(occurrences)},
        ("doc_id", "position"),
    )
    return matched.select(
        "doc_id", "position", "fillers", explode("uses").alias("item")
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``), with
    ``n_matched_words``, the item's ``coverage``, and whether any slot value changed (``refilled``).

    Rows with the same id, including null, are treated as one document or item. Empty items never
    match. The corpus is scanned once, and tasks emit only windows that pass a Bloom filter of the
    benchmark's hashes, so the benchmark can be any size.
    """
    substitutions = arrays_zip(
        col("item.fillers").alias("old"), col("fillers").alias("new")
    )
    windows = _match_windows(docs, benchmark, rule).select(
        "doc_id",
        "item.item_id",
        "item.item_words",
        "item.position",
        (col("position") - col("item.position")).alias("shift"),
        substitutions.alias("swaps"),
    )
    group_cols = ("doc_id", "item_id", "item_words")
    covered = sequence("position", col("position") + _width(rule) - 1)
    alignments = (
        windows.repartition("doc_id")
        .groupBy(*group_cols, "shift")
        .agg(
            _collect_array_union(covered).alias("covered"),
            _collect_array_union(col("swaps")).alias("swaps"),
        )
    )
    n_consistent = least(
        *(size(array_distinct(f"swaps.{side}")) for side in ("old", "new"))
    )
    matches = (
        alignments.filter(n_consistent >= rule.min_consistency * size("swaps"))
        .groupBy(*group_cols)
        .agg(
            size(_collect_array_union(col("covered")))
            .cast("long")
            .alias("n_matched_words"),
            bool_or(exists("swaps", lambda pair: pair["old"] != pair["new"])).alias(
                "refilled"
            ),
        )
        .withColumn("coverage", col("n_matched_words") / col("item_words"))
    )
    has_min_words = col("n_matched_words") >= rule.min_words
    return matches.filter(has_min_words | (col("coverage") >= rule.min_coverage)).drop(
        "item_words"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return a ``contaminated`` flag for each row, with the ``item_ids`` matched by
    ``find_benchmark_items``, their maximum ``coverage``, and whether any slot value changed
    (``refilled``)."""
    matches = (
        find_benchmark_items(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or("refilled").alias("refilled"),
        )
    )
    doc_ids = select_texts(docs).select("doc_id")
    return left_join(doc_ids, matches, ["doc_id"], match_nulls=True).select(
        "doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("refilled", lit(False)).alias("refilled"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated_ids = (
        find_benchmark_items(docs, benchmark, rule).select("doc_id").distinct()
    )
    return apply_filter_decisions(
        docs, contaminated_ids.withColumn("stays", lit(False))
    )
