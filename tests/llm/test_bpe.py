"""Tests that encoding deduplicated chunks matches tokenizing the full text."""

from array import array
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size, when
from tokenizers import Tokenizer, models

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_prose,
    sha256,
)
from tillstar.llm.bpe import decode_documents, encode_documents
from tillstar.llm.chunks import split_into_chunks, merge_token_ids
from tillstar.llm.queries import TOKENIZER, token_digests
from tillstar.llm.tokenizer import SharedTokenizer, resolve_tokenizer_path

TOKENIZER_FILES = [TOKENIZER, "byte_bpe_50k.json"]
# Synthetic text fragments chosen to exercise tokenizer edge cases.
TEXT_FRAGMENTS = [" ", " ", "  ", "\n", "\u00a0", "\u3000", "\x1c", "'s", "'", "The"]
TEXT_FRAGMENTS += ["ing", "tion", "1", "?!"]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "e",
    "\u0301",
    "Σ",
    "İ",
    "\u1100",
    "\u1161",
    "\U0001f431",
]


def generate_random_text(seed, count):
    return "".join(Random(seed).choices(TEXT_FRAGMENTS, k=count))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_token_digests_match_reference_tokenizer(spark, corpus, corpus_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))

    def build_expected_row(doc_id, text):
        ids, decoded = round_trip(tokenizer, text)
        return doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)

    assert collect_sorted_rows(token_digests(spark, corpus)) == sort_rows(
        build_expected_row(*r) for r in corpus_texts
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_with_shared_passages_matches_reference(cluster, name):
    passage = generate_random_text("shared", 3000)
    path = resolve_tokenizer_path(name)
    rows = [
        (
            n,
            generate_random_text(n, 40 * n)
            + passage[n * 97 :]
            + generate_random_text(-n, 300),
        )
        for n in range(20)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[3],
        (None, passage),
        (3, passage),
        (50, LONG_TEXT[1000:]),
    ]
    encoded = encode_documents(make_documents_df(cluster, rows), path, decode=True)
    tokenizer = Tokenizer.from_file(path)
    expected = [(doc_id, *round_trip(tokenizer, text)) for doc_id, text, *_ in rows]
    assert collect_sorted_rows(encoded) == sort_rows(expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_merge_handles_arbitrary_chunk_boundaries(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encode = SharedTokenizer(spark, resolve_tokenizer_path(name)).encode
    for seed in range(1500):
        text, rng = generate_random_text(seed, 40), Random(seed)
        boundaries = sorted(rng.sample(range(1, len(text)), rng.choice([1, 3, 30])))
        chunks = [
            text[start:end] for start, end in pairwise([0, *boundaries, len(text)])
        ]
        merged_ids = merge_token_ids(
            [(chunk, encode(chunk)) for chunk in chunks], encode
        )
        assert array("i", merged_ids).tolist() == round_trip(tokenizer, text)[0], chunks


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_per_word_batch_encoding_matches_reference(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [generate_random_text(n, n % 30) for n in range(3000)]
    actual = SharedTokenizer(spark, resolve_tokenizer_path(name)).encode_all(
        pa.array(texts)[1:]
    )
    assert actual.to_pylist() == [round_trip(tokenizer, text)[0] for text in texts[1:]]


@pytest.mark.parametrize(
    "text", [LONG_TEXT, LONG_TEXT.replace(" ", "")], ids=["prose", "blob"]
)
def test_merge_reencodes_only_near_chunk_boundaries(spark, text):
    encode = SharedTokenizer(spark, resolve_tokenizer_path(TOKENIZER)).encode
    reencoded = []
    encoded_chunks = [(chunk, encode(chunk)) for chunk in split_into_chunks(text)]
    assert merge_token_ids(
        encoded_chunks, lambda part: reencoded.append(part) or encode(part)
    ) == encode(text)
    assert sum(map(len, reencoded)) < 0.15 * len(text)


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_prose("moved", 200)
    standalone = split_into_chunks(passage)
    embedded = split_into_chunks(f"{generate_prose('before')} {passage} And more.")
    assert "".join(standalone) == passage and len(standalone) > 10
    assert set(standalone[2:-1]) <= set(embedded)


def test_token_ids_decode_to_original_text(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    encoded = encode_documents(make_documents_df(spark, EDGE_CASE_ROWS), path)
    with_null_ids = encoded.withColumn("ids", when(size("ids") > 0, col("ids")))
    expected = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert collect_sorted_rows(decode_documents(with_null_ids, path)) == sort_rows(
        expected
    )


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    path = str(tmp_path / "across.json")
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(path)
    with pytest.raises(ValueError, match="independently"):
        SharedTokenizer(spark, path)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert token_digests(spark, empty_corpus).collect() == []
