"""Test the quality classifier on held-out labels, and the effect of site priors on its scores."""

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, split_words
from tillstar.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    drop_low_quality,
    fit_quality_model,
    extract_host_and_path,
)
from tillstar.llm.queries import document_quality
from tillstar.llm.tables import CORPUS_DDL, read_corpus_table


class StubEvidence(QualityModel):
    """Stub model that parses each text as its own predicted probability."""

    def evidence(self, text):
        return text.cast("double")


def run_classifier(docs, model):
    return classify_quality(docs, model, col("source"), col("lang"))


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    dataset = str(data_dir / "sf0.1")
    return [read_corpus_table(spark, dataset, name) for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def model(sample):
    docs, labels = sample
    return fit_quality_model(
        docs, labels.where("doc_id % 2 = 0"), max_training_rows=1500
    )


def test_keeps_clean_and_drops_low_quality_or_toxic_held_out_documents(sample, model):
    docs, labels = sample
    held_out = (
        run_classifier(docs, model)
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert held_out.kept[(held_out.quality == 1) & (held_out.toxic == 0)].mean() >= 0.99
    assert held_out.kept[held_out.quality == 0].mean() <= 0.05
    assert held_out.kept[held_out.toxic == 1].mean() <= 0.05


def test_site_prior_overrides_only_borderline_predictions(cluster):
    site_means = dict.fromkeys([("good", "a"), ("mixed", "blog")], 0.97)
    site_means |= dict.fromkeys([("bad", "a"), ("mixed", "ads")], 0.03)
    rows = [
        (0, str(mean), path, host)
        for (host, path), mean in site_means.items()
        for _ in range(60)
    ]
    pages = [
        ("0.4", "a", "good", True),
        ("0.6", "a", "bad", False),
        ("0.4", "blog", "mixed", True),
        ("0.6", "ads", "mixed", False),
        ("0.4", "unseen", "good", True),
        ("0.6", None, "bad", False),
        ("0.001", "a", "good", False),
        ("0.999", "a", "bad", True),
        ("0.4", "a", "lone", False),
        ("0.6", "a", None, True),
    ]
    rows += [(doc_id, *page[:3]) for doc_id, page in enumerate(pages, 1)]
    result = run_classifier(make_documents_df(cluster, rows), StubEvidence({}, {}))
    actual = collect_sorted_rows(result.where("doc_id > 0"), "doc_id", "kept", "score")
    assert [kept for _, kept, _ in actual] == [page[3] for page in pages]
    assert [score for *_, score in actual[-2:]] == pytest.approx([0.4, 0.6])


def test_edge_case_rows_are_scored_and_filtered_consistently(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    predictions = collect_sorted_rows(
        run_classifier(docs, model), "doc_id", "kept", "score"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [row[1:] for row in predictions if row[0] in (900, 901, 902)] == [
        (False, 0)
    ] * 3
    filtered_docs = drop_low_quality(docs, model, col("source"), col("lang"))
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_rows(filtered_docs, "doc_id") == [
        (doc_id,) for doc_id, kept, _ in predictions if kept
    ]


@pytest.mark.parametrize(
    "labels", [[], [(903, None, 0), (908, 1, None), (908, 1, 0), (None, 0, 1)]]
)
def test_keeps_all_nonblank_texts_without_negative_examples(spark, labels):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(docs, make_df(spark, CORPUS_DDL["labels"], labels))
    expected = [
        (doc_id, bool(split_words(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        run_classifier(docs, model), "doc_id", "kept"
    ) == sort_rows(expected)


def test_extracts_host_and_top_level_directory_from_url(spark):
    urls = [
        "https://WWW.Example.com/blog/2020/a.html?x=1",
        "http://example.org/page",
        "no url",
    ]
    sites = make_df(spark, "url string", zip(urls)).select(
        *extract_host_and_path(col("url"))
    )
    assert collect_sorted_rows(sites) == [
        (None, None),
        ("example.com", "blog"),
        ("example.org", ""),
    ]


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert document_quality(spark, empty_corpus).collect() == []
