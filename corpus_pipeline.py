"""Pipeline that turns raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. Its
output is materialized as Parquet before the next stage starts, so losing an executor requires
recomputing at most part of one stage.

All stages except the last preserve their input columns, including extra ones. The first stage
drops null and empty texts; later stages pass them through, and they produce no tokens. Duplicate
rows are deduplicated by the second stage. Empty input produces empty output.

The stages share executors, which retain much of the memory allocated by earlier stages. Stages
that run Python therefore first configure the session to send texts in small batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillstar.llm.batches import use_small_batches
from tillstar.llm.bpe import encode_documents
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.jaccard_join import drop_near_duplicates
from tillstar.llm.quality_classifier import drop_low_quality, fit_quality_model
from tillstar.llm.queries import TOKENIZER
from tillstar.llm.secret_scan import redact_secrets
from tillstar.llm.tables import read_corpus_table, read_documents
from tillstar.llm.tokenizer import resolve_tokenizer_path
from tillstar.operators.staging import stage_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and empty documents using a model fit on the dataset's labels."""
    use_small_batches(spark)
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(training_docs, labels)
    return drop_low_quality(docs, model, host=col("source"), path=col("lang"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group (5-word shingles, Jaccard >= 80%)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, the text ``decoded`` from them, and ``n_tokens``."""
    use_small_batches(spark)
    encoded = encode_documents(docs, resolve_tokenizer_path(TOKENIZER), decode=True)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the dataset's documents."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in PIPELINE_STAGES:
        docs = stage_as_table(apply_stage(spark, docs, sf_dir))
    return docs
