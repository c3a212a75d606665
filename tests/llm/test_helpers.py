"""Tests for word hashing, array expressions, the Bloom filter and applying filter decisions."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import make_documents_df, split_words
from tillstar.llm import key_filter
from tillstar.llm.batches import (
    extract_lowercase_words,
    mix64,
    make_record_batch,
    rolling_hashes,
    slice_batches,
)
from tillstar.llm.expressions import span_gaps, running_sums, span, substrings
from tillstar.llm.selection import apply_filter_decisions

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "\0", "é", "É", " ", "\n", "b" * 7, "c" * 60]
)
TEXTS = st.lists(TEXT_FRAGMENTS).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = extract_lowercase_words(pa.array(["cut off", *texts])[1:])
    expected = [split_words(text, lower=True) for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip((word for words in expected for word in words), actual.hashes))
    assert len(pairs) == len(dict(pairs)) == len(set(actual.hashes))


def test_rolling_hash_depends_on_content_and_order_but_not_offset():
    values = mix64(np.array([1, 2, 3, 1, 2, 1]))
    original, shifted, reordered, extended = rolling_hashes(
        values, *np.array([[0, 3, 4, 0], [2, 5, 6, 3]])
    )
    assert original == shifted and len({original, reordered, extended}) == 3


def test_batch_slicing_does_not_split_texts():
    texts = ["x" * size for size in (0, 3_000_000, 10, 1_500_000, 1_500_000, 0)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([make_record_batch(text=texts)])
    ]
    assert len(slices) > 1 and sum(slices, []) == texts


def test_running_sums_handle_any_array_length(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 7, 8, 9, 100)]
    sums = spark.range(1).select(
        *(running_sums(lit(a).cast("array<int>")) for a in arrays)
    )
    assert list(sums.first()) == [list(accumulate(array)) for array in arrays]


def test_extracts_gaps_between_overlapping_spans_by_code_point(spark):
    text = "".join(chr(0x1F400 + n % 50) if n % 3 else str(n % 10) for n in range(2048))
    intervals = [(600, 700), (0, 5), (650, 660), (690, 1024), (1024, 1030)]
    spans = F.array(*(span(lit(start), lit(end)) for start, end in intervals))
    gaps = (
        spark.range(1)
        .select(substrings(lit(text), span_gaps(spans, lit(len(text)))))
        .first()[0]
    )
    assert gaps == ["", text[5:600], "", text[1030:]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).select("id", xxhash64("id").alias("key"))
    bloom_filter = key_filter.BloomFilter(hashes.filter("id < 1000").select("key"))
    matches = hashes.filter(bloom_filter.lets_through(col("key")))
    true_positives, false_positives = matches.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert true_positives == 1000 and false_positives < 20


def test_filter_decisions_are_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    docs = make_documents_df(
        spark, [(doc_id, "text") for doc_id in (*range(300), 0, 1, 299, None)]
    )
    decision_keys = make_df(
        spark, "doc_id int", [(doc_id,) for doc_id in (*range(290), None)]
    )
    filtered_docs = apply_filter_decisions(
        docs, decision_keys.withColumn("stays", expr("doc_id <=> 0"))
    )
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_rows(filtered_docs, "doc_id") == [
        (doc_id,) for doc_id in (0, *range(290, 300), 299)
    ]
