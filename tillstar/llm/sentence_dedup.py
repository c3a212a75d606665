"""Deduplicate passages across a corpus using sliding spans of whole sentences."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    equal_null,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substring,
    transform,
    when,
)

from tillstar.llm.batches import (
    NOT_SPACE,
    Batches,
    TextBytes,
    Words,
    make_byte_mask,
    is_run_start,
    mix64,
    make_record_batch,
    rolling_hashes,
    slice_batches,
    to_text_bytes,
    extract_words,
)
from tillstar.llm.expressions import span_gaps, let
from tillstar.llm.tables import select_texts
from tillstar.operators.joins import left_join, lookup_join
from tillstar.operators.staging import stage_as_table

_SENTENCE_TERMINATORS = make_byte_mask(".!?")
_CLOSING_PUNCTUATION = make_byte_mask("\"')]")
# The text checksum distinguishes rows with the same id.
_ROW_KEY = ("doc_id", "checksum")
_SPAN_DDL = "doc_id long, checksum int, start int, end int, hash long, is_echo boolean"


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings. A span is ``sentences`` consecutive sentences. It is extended until it
    has ``min_words``, since short spans repeat by chance, and uses fewer sentences once it reaches
    ``enough_words``.

    In tables and run-on text, a passage of ``passage_words`` may contain no such span. A fallback
    span of ``enough_words`` then ignores sentence boundaries, so no duplicate that long is missed.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    passage_words: int = 51

    def __post_init__(self):
        if self.sentences < 1 or not 0 < self.enough_words <= self.passage_words:
            raise ValueError(
                "A span needs a sentence and a word, and must fit in a passage"
            )


def _sentence_bounds(text: TextBytes, words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = text.data[words.ends - 1]
    prev_byte = text.data[words.ends - 2]
    is_boundary = np.ones(len(words.ends) + 1, bool)
    is_boundary[1:] = _SENTENCE_TERMINATORS[last_byte] | (
        _CLOSING_PUNCTUATION[last_byte] & _SENTENCE_TERMINATORS[prev_byte]
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(text.data == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _span_ends(bounds: np.ndarray, rule: SpanConfig) -> np.ndarray:
    """Return the end boundary index of the shortest span starting at each boundary."""
    min_ends, max_ends = (
        np.searchsorted(bounds, bounds + count)
        for count in (rule.min_words, rule.enough_words)
    )
    return np.minimum(
        np.maximum(np.arange(len(bounds)) + rule.sentences, min_ends), max_ends
    )


def _sentence_spans(
    bounds: np.ndarray, rule: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of the shortest spans starting and ending at each sentence.
    Without the latter, the last sentences of a duplicate passage might not be covered.
    """
    count = len(bounds)
    indices = np.arange(count)
    ends = _span_ends(bounds, rule)
    starts = count - 1 - _span_ends(-bounds[::-1], rule)[::-1]
    is_new = (starts >= 0) & (ends[starts] != indices)
    span_starts = np.concatenate([indices[ends < count], starts[is_new]])
    span_ends = np.concatenate([ends[ends < count], indices[is_new]])
    return bounds[span_starts], bounds[span_ends]


def _fallback_span_starts(
    words: Words, starts: np.ndarray, ends: np.ndarray, rule: SpanConfig
) -> np.ndarray:
    """Return a fallback span start for each passage containing none of the given spans: the first
    longest word that leaves room for a span. All copies of a passage get the same start word.
    """
    count = len(words.hashes)
    earliest_end = np.full(count + 1, count)
    np.minimum.at(earliest_end, starts, ends)
    earliest_end = np.minimum.accumulate(earliest_end[::-1])[::-1]
    # A sentence boundary at the very edge of a passage may be missing in its duplicates.
    passages = np.flatnonzero(words.remaining() >= rule.passage_words)
    passages = passages[earliest_end[passages + 1] >= passages + rule.passage_words]

    sizes = words.ends - words.starts
    anchors = passages
    for offset in range(1, rule.passage_words - rule.enough_words + 1):
        anchors = np.where(
            sizes[passages + offset] > sizes[anchors], passages + offset, anchors
        )
    return np.unique(anchors)


def _word_spans(
    text: TextBytes, words: Words, rule: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted word ranges of all spans, deduplicated so that no span matches itself."""
    starts, ends = _sentence_spans(_sentence_bounds(text, words), rule)
    fallbacks = _fallback_span_starts(words, starts, ends, rule)
    starts = np.append(starts, fallbacks)
    ends = np.append(ends, fallbacks + rule.enough_words)
    ranges = np.sort(starts << 32 | ends)
    return np.divmod(ranges[is_run_start(ranges)], 1 << 32)


def _hash_spans(rule: SpanConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield span hashes and byte ranges. ``is_echo`` flags later duplicates within one text."""
    for batch in slice_batches(batches):
        text = to_text_bytes(batch["text"])
        words = extract_words(text, NOT_SPACE[text.data])
        starts, ends = _word_spans(text, words, rule)
        word_rows = words.rows()
        in_same_row = word_rows[starts] == word_rows[ends - 1]
        starts = starts[in_same_row]
        ends = ends[in_same_row]
        rows, hashes = word_rows[starts], rolling_hashes(words.hashes, starts, ends)
        is_duplicate_in_row = np.ones(len(rows), bool)
        is_duplicate_in_row[np.unique(hashes ^ mix64(rows), return_index=True)[1]] = (
            False
        )
        yield make_record_batch(
            **{name: batch[name].take(rows) for name in _ROW_KEY},
            start=(words.starts[starts] - text.offsets[rows]).astype(np.int32),
            end=(words.ends[ends - 1] - text.offsets[rows]).astype(np.int32),
            hash=hashes,
            is_echo=is_duplicate_in_row,
        )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans that duplicate an earlier occurrence."""
    first_in_text_df = spans.filter(~col("is_echo")).drop("is_echo")
    duplicate_hashes = (
        first_in_text_df.groupBy("hash")
        .agg(F.min("doc_id").alias("owner"), F.count(lit(1)).alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    joined_df = lookup_join(
        first_in_text_df, {"hash": stage_as_table(duplicate_hashes)}, spread_by=_ROW_KEY
    )
    cross_doc_duplicates = joined_df.filter(
        isnotnull("owner") & ~equal_null("owner", "doc_id")
    )
    columns = (*_ROW_KEY, "start", "end")
    return cross_doc_duplicates.select(*columns).union(
        spans.filter("is_echo").select(*columns)
    )


def _remove_spans(text: Column, byte_spans: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        segments = transform(span_gaps(byte_spans, length(data)), extract_gap)
        return array_join(F.filter(segments, lambda segment: segment.rlike(r"\S")), "")

    return let(text.cast("binary"), concat_gaps)


def remove_repeated_passages(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove sentences in duplicate spans and return ``doc_id``, ``text`` and ``n_removed_chars``
    for every row. The first occurrence, the earliest in the lowest ``doc_id``, is kept.

    A sentence ends at a line feed or a word ending in ``.``, ``!`` or ``?``. Spans are compared by
    their words, ignoring spacing. Whitespace next to a removed passage is kept unless the remaining
    segment is blank, so a full duplicate becomes empty. Texts too short for a span are unchanged.
    A duplicate of ``rule.passage_words`` words is at least partly removed, regardless of sentence
    boundaries. Rows with the same id are not deduplicated against each other; null ids rank last.

    Finding duplicates shuffles only hashes and offsets; the text is shuffled once, for the final
    join. Partial aggregation and a salted join handle skew, e.g. a span in a third of documents.
    """
    texts = select_texts(docs).withColumn("checksum", F.hash("text"))
    spans = stage_as_table(texts.mapInArrow(partial(_hash_spans, rule), _SPAN_DDL))
    removals = (
        _find_duplicate_spans(spans)
        .groupBy(*_ROW_KEY)
        .agg(collect_set(struct("start", "end")).alias("removed"))
    )
    text, removed = col("text"), col("removed")
    return (
        left_join(texts, removals, _ROW_KEY, match_nulls=True)
        .withColumn(
            "rest", when(isnull(removed), text).otherwise(_remove_spans(text, removed))
        )
        .select(
            "doc_id",
            col("rest").alias("text"),
            (length(text) - length("rest")).cast("long").alias("n_removed_chars"),
        )
    )
