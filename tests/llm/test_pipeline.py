"""Test the pipeline from documents to tokens. The injected texts and credential are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tillstar.llm.queries import TOKENIZER
from tillstar.llm.tables import read_corpus_table
from tillstar.llm.tokenizer import resolve_tokenizer_path
from tillstar.operators.staging import stage_as_table

CLEAN, JUNK, ABUSE, COPY, NEAR_COPY, LEAK, SECRET = range(1, 8)


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Return the input and each stage's output for sample texts with one injected defect each."""
    dataset = str(data_dir / "sf0.01")
    docs, labels, benchmark = (
        read_corpus_table(spark, dataset, name)
        for name in ("documents", "labels", "benchmark")
    )
    clean_docs = docs.join(labels, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND n_chars > 1400"
    )
    texts = [text for _, text in collect_sorted_rows(clean_docs, "doc_id", "text")]
    texts_by_id = {
        CLEAN: texts[0],
        JUNK: texts[1].upper().replace(" ", "!! "),
        ABUSE: texts[2].replace(". ", ". Worthless idiot, pathetic clown. ", 3),
        COPY: texts[0],
        NEAR_COPY: texts[0] + " And so on.",
        LEAK: f"{texts[3]} {benchmark.first().text}",
        SECRET: f"{texts[4]} password=hunter2hunter2 and more.",
    }
    rows = [
        (doc_id, text, "en", "site", len(text)) for doc_id, text in texts_by_id.items()
    ]
    results = [make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])]
    for _, apply_stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(stage_as_table(apply_stage(spark, results[-1], dataset)))
    return results


def test_each_stage_removes_expected_documents(stages):
    remaining_ids = [
        {n for (n,) in collect_sorted_rows(docs, "doc_id") if n in range(8)}
        for docs in stages
    ]
    removed_ids = [
        before - after for before, after in zip(remaining_ids, remaining_ids[1:])
    ]
    assert removed_ids == [{JUNK, ABUSE}, {COPY, NEAR_COPY}, {LEAK}, set(), set()]
    assert all(docs.dtypes == stages[0].dtypes for docs in stages[:-1])


def test_tokenizes_redacted_texts(stages):
    redacted = collect_sorted_rows(stages[-2], "doc_id", "text", "n_chars")
    [redacted_text] = [text for doc_id, text, _ in redacted if doc_id == SECRET]
    assert redacted_text.endswith(" [REDACTED] and more.")
    assert all(len(text) == n_chars for _, text, n_chars in redacted)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = [(doc_id, tokenizer.encode(text).ids) for doc_id, text, _ in redacted]
    assert collect_sorted_rows(stages[-1], "doc_id", "ids") == sort_rows(expected)


def measure_max_batch_bytes(session):
    """Return the largest Arrow batch size, in bytes, when one task sends Python 12 MB of text."""

    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts = session.range(3000, numPartitions=1).selectExpr(
        "rpad(id, 4000, 'x') AS text"
    )
    return texts.select(F.max(batch_bytes("text"))).first()[0]


@pytest.mark.parametrize(
    "name", ["quality_classifier", "near_duplicates", "decontamination", "bpe_encoding"]
)
def test_stage_limits_arrow_batch_size(spark, empty_corpus, name):
    session = spark.newSession()
    dict(corpus_pipeline.PIPELINE_STAGES)[name](
        session, make_documents_df(session, []), empty_corpus
    )
    assert measure_max_batch_bytes(session) < 3 * 2**20


def test_preserves_configured_arrow_batch_size(spark, empty_corpus):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "256k")
    corpus_pipeline.tokenize(session, make_documents_df(session, []), empty_corpus)
    assert measure_max_batch_bytes(session) < 300 * 2**10


def test_empty_corpus_returns_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
