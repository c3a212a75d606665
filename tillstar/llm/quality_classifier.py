"""Document quality classification using hierarchical empirical Bayes.

A classifier trained on labelled documents scores each text. This evidence is combined with a prior:
the rate of good documents under the same path, shrunk toward the host's rate, which is in turn
shrunk toward the global rate. Borderline pages therefore follow their site's prior, clear cases are
decided by their text, and sites with few pages have little influence.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from tillstar.llm.batches import (
    Batches,
    to_list_array,
    mix64,
    make_record_batch,
    slice_batches,
)
from tillstar.llm.expressions import let
from tillstar.llm.quality_features import (
    LogisticModel,
    extract_features,
    fit_logistic,
    tokenize_words,
)
from tillstar.llm.shrinkage import (
    mean_rate,
    estimate_prior_strength,
    posterior_mean_rate,
)
from tillstar.llm.tables import select_texts
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import top_rows_per_group
from tillstar.operators.staging import stage, stage_as_table

# Defect types, as SQL predicates on a document's labels. Each defect gets its own regression.
DEFECT_CONDITIONS = {"junk": "quality = 0", "toxic": "toxic = 1"}

# An indicator word needs at least this lift in defective documents, and at least this
# G statistic to be significant.
_MIN_LIFT, _MIN_G = 5, 15
# Probabilities are clipped to keep the odds finite.
_MAX_PROBABILITY = 1 - 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Indicator word hashes (``telltales``) and a regression for each defect in the labels."""

    telltales: Mapping[str, np.ndarray]
    regressions: Mapping[str, LogisticModel]

    def evidence(self, text: Column) -> Column:
        """Return the probability of no defects given only the text, or 0 if it has no words."""

        def score_batch(texts: pa.Array) -> np.ndarray:
            defect_features = zip(
                self.telltales, extract_features(texts, self.telltales.values())
            )
            clean_probs = (
                1 - self.regressions[defect].probability(features)
                for defect, features in defect_features
            )
            return np.prod([np.ones(len(texts)), *clean_probs], axis=0)

        @arrow_udf("double")
        def predict_clean_probability(texts: pa.Array) -> pa.Array:
            batches = slice_batches([make_record_batch(text=texts)])
            return pa.array(
                np.concatenate([[], *(score_batch(batch["text"]) for batch in batches)])
            )

        return predict_clean_probability(text) * text.rlike(r"\S").cast("int")


def _min_phrase_hash(words: Column) -> Column:
    def hash_trigram(word: Column, index: Column) -> Column:
        return xxhash64(word, get(words, index + 1), get(words, index + 2))

    return array_min(transform(words, hash_trigram))


def _training_sample(
    docs: DataFrame, labels: DataFrame, defects: Mapping[str, str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` texts by lowest id hash, with their labels as ``marks``. The labels
    are broadcast only after the limit is applied.

    Near duplicates usually share a trigram MinHash and are deduplicated on it. Otherwise every word
    of a heavily duplicated text would look like an indicator word.
    """
    label_aggs = (
        F.max(expr(condition).cast("double")).alias(defect)
        for defect, condition in defects.items()
    )
    sampled_labels = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(struct(*label_aggs).alias("marks"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    min_hash = let(split("text", " "), _min_phrase_hash)
    labelled = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("family", min_hash)
    )
    return stage_as_table(
        top_rows_per_group(labelled, ["family", "marks"], ["text"], 1, "place")
    )


def _distinct_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = tokenize_words(batch["text"])
        rows = words.rows()
        first_indices = np.unique(words.hashes ^ mix64(rows), return_index=True)[1]
        yield make_record_batch(
            word=words.hashes[first_indices],
            marks=batch["marks"].take(rows[first_indices]),
        )


def _select_indicator_words(
    sample: DataFrame, words_per_defect: int
) -> dict[str, np.ndarray]:
    """Return the top indicator words by G statistic for each defect present in the sample."""
    label_schema = sample.schema["marks"].dataType
    class_counts = [
        array(*(count_if(col("marks")[defect] == label) for label in (0, 1))).alias(
            defect
        )
        for defect in label_schema.names
    ]
    totals = sample.agg(*class_counts).first()
    occurrences = sample.mapInArrow(
        _distinct_words, f"word long, marks {label_schema.simpleString()}"
    )
    word_counts = stage(occurrences.groupBy("word").agg(*class_counts))

    def select_top_words(flaw: str) -> np.ndarray:
        (total_negatives, total_positives), negatives, positives = (
            totals[flaw],
            col(flaw)[0],
            col(flaw)[1],
        )
        expected = total_positives * (negatives + 0.5) / (total_negatives + 0.5)
        g_stat = 2 * (positives * log(positives / expected) - positives + expected)
        indicators = word_counts.filter(
            (positives >= _MIN_LIFT * expected) & (g_stat >= _MIN_G)
        )
        return (
            indicators.orderBy(g_stat.desc(), "word")
            .limit(words_per_defect)
            .toArrow()["word"]
            .to_numpy()
        )

    return {
        defect: select_top_words(defect)
        for defect in label_schema.names
        if totals[defect][1]
    }


def _extract_feature_batches(
    telltales: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        [features] = extract_features(batch["text"], [telltales])
        yield make_record_batch(
            mark=batch["mark"],
            row=to_list_array(features.ravel(), np.full(*features.shape)),
        )


def _fit_defect_classifier(
    sample: DataFrame, flaw: str, telltales: np.ndarray
) -> LogisticModel:
    labelled = sample.select("text", col("marks")[flaw].alias("mark")).dropna()
    training_data = labelled.mapInArrow(
        partial(_extract_feature_batches, telltales), "mark double, row array<double>"
    )
    labels, features = training_data.toArrow().columns
    return fit_logistic(
        pc.list_flatten(features).to_numpy().reshape(len(labels), -1), labels.to_numpy()
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, str] = DEFECT_CONDITIONS,
    max_training_rows: int = 10_000,
    words_per_defect: int = 128,
) -> QualityModel:
    """Fit one classifier per defect on at most ``max_training_rows`` labelled documents.

    A null label excludes the document for that defect. An id is positive if any of its labels is.
    A defect with no positive labels is never predicted, so without labels all text passes.
    """
    sample = _training_sample(docs, labels, defects, max_training_rows)
    indicator_words = _select_indicator_words(sample, words_per_defect)
    jobs = {
        defect: partial(_fit_defect_classifier, sample, defect, words)
        for defect, words in indicator_words.items()
    }
    return QualityModel(indicator_words, run_concurrently(docs.sparkSession, jobs))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and the first directory of its path, or nulls for an invalid URL."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def _odds(probability: Column) -> Column:
    clipped = least(
        greatest(probability, lit(1 - _MAX_PROBABILITY)), lit(_MAX_PROBABILITY)
    )
    return 1 / (1 / clipped - 1)


def _with_posteriors(scored: DataFrame, threshold: float) -> DataFrame:
    """Add the priors, ``score`` and ``kept`` to rows with ``host``, ``path`` and ``evidence``."""
    n, hits, host_n, host_hits = map(col, ("n", "hits", "host_n", "host_hits"))
    path_stats = stage(
        scored.filter(isnotnull("host"))
        .groupBy("host", "path")
        .agg(count(lit(1)).alias("n"), F.sum("evidence").alias("hits"))
    )
    host_stats = stage(
        path_stats.groupBy("host").agg(F.sum(n).alias("n"), F.sum(hits).alias("hits"))
    )
    site_stats = stage(
        lookup_join(
            path_stats, {"host": host_stats.toDF("host", "host_n", "host_hits")}, "path"
        )
    )
    global_prior = lit(mean_rate(host_stats))
    host_strength = estimate_prior_strength(host_stats, global_prior)
    # Hosts with a single path carry no information about between-path variance.
    path_strength = estimate_prior_strength(
        site_stats.filter(n < host_n),
        posterior_mean_rate(host_hits, host_n, global_prior, host_strength),
    )

    # Use leave-one-out priors so that a document's evidence is not counted twice.
    evidence = col("evidence")
    host_prior = posterior_mean_rate(
        host_hits - evidence, host_n - 1, global_prior, host_strength
    )
    path_prior = posterior_mean_rate(
        hits - evidence, n - 1, col("host_prior"), path_strength
    )
    odds = _odds(evidence) * _odds(col("path_prior")) / _odds(global_prior)
    return (
        lookup_join(scored, {("host", "path"): site_stats}, spread_by="doc_id")
        .withColumn("host_prior", coalesce(host_prior, global_prior))
        .withColumn("path_prior", coalesce(path_prior, global_prior))
        .withColumn("score", when(evidence > 0, 1 / (1 + 1 / odds)).otherwise(0.0))
        .withColumn("kept", col("score") >= threshold)
    )


def _score_documents(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    **extra_columns: Column,
) -> DataFrame:
    texts = select_texts(
        docs, host=host, path=coalesce(path.cast("string"), lit("")), **extra_columns
    )
    return texts.withColumn("evidence", model.evidence(col("text"))).drop("text")


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's text ``evidence``, ``host_prior``, ``path_prior``, ``score`` (the posterior
    probability of good quality) and ``kept`` flag.

    A text without words scores 0. A null host gets the global prior, and a null path is treated as
    the host's root. Duplicate rows and null ids are counted like any others. Site statistics use
    partial aggregation over all documents and are joined back with a broadcast or salted join.
    """
    scored = stage_as_table(_score_documents(docs, model, host, path))
    return _with_posteriors(scored, threshold).select(
        "doc_id",
        "host",
        "path",
        "evidence",
        "host_prior",
        "path_prior",
        "score",
        "kept",
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with all their columns.

    Texts are scored a second time when the output is computed, which is cheaper than shuffling them
    to join with their scores.
    """
    scored = _score_documents(docs, model, host, path, doc=struct("*"))
    return _with_posteriors(scored, threshold).filter("kept").select("doc.*")
