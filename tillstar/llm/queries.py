"""Queries that run the corpus operators on a dataset with their production settings.

Where an operator returns long texts or arrays, its query returns digests instead, which can be
used to compare two runs or two copies of a corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillstar.llm.bpe import encode_documents
from tillstar.llm.chat_template import format_chats, extract_loss_text, parse_turns
from tillstar.llm.decontamination import flag_contaminated
from tillstar.llm.jaccard_join import find_jaccard_components
from tillstar.llm.language_model import fit_language_model, score_documents
from tillstar.llm.quality_classifier import classify_quality, fit_quality_model
from tillstar.llm.quality_rules import apply_quality_rules
from tillstar.llm.secret_scan import PATTERNS, scan_secrets
from tillstar.llm.sentence_dedup import remove_repeated_passages
from tillstar.llm.sharding import assign_shards, shard_for_key
from tillstar.llm.tables import read_corpus_table, read_documents, select_texts
from tillstar.llm.tokenizer import resolve_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
SHARDS = 24


def document_quality(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's probability of being neither low quality nor toxic. The table has
    no URLs, so ``source`` is used as the host and ``lang`` as the path."""
    docs = read_documents(spark, dataset)
    model = fit_quality_model(docs, read_corpus_table(spark, dataset, "labels"))
    return classify_quality(docs, model, host=col("source"), path=col("lang"))


def secret_findings(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's match count per known secret pattern, a digest of those matches,
    all ``spans`` as ``kind:start:end``, and the number of entropy-based findings."""
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    return scan_secrets(read_documents(spark, dataset)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(filter_by_kind(*kinds)))
        .cast("long")
        .alias("n_entropy"),
    )


def token_digests(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, dataset)
    return encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's quality metrics and the rule results for it and its source."""
    return apply_quality_rules(read_documents(spark, dataset), host=col("source"))


def deduplicated_texts(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_documents(spark, dataset))


def language_model_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's log10 probability, holding out 1/7 of the corpus from training."""
    docs = read_documents(spark, dataset)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_in_context",
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records and return digests of the turns and loss text parsed from the output."""
    formatted = col("formatted")
    parsed_df = format_chats(records).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, col("loss_spans")),
        }
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "layout",
    )


def shard_assignments(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's shard and slot, its stored size including an eight-byte header, and
    the shard it would be assigned to if one more shard were added."""
    records = select_texts(read_corpus_table(spark, dataset, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + 8).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = shard_for_key(col("doc_id"), [1] * (SHARDS + 1))
    return assign_shards(records, "doc_id", [1] * SHARDS).withColumn(
        "grown_shard", grown_shard
    )


def benchmark_contamination(spark: SparkSession, dataset: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    benchmark = read_corpus_table(spark, dataset, "benchmark")
    return flag_contaminated(read_documents(spark, dataset), benchmark)


def similar_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return find_jaccard_components(
        read_documents(spark, dataset), shingle_words=4, min_percent=85
    )
