"""Schemas and readers for a corpus dataset: a directory with one ``<table>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillstar.filesystem import literal_path
from tillstar.operators.frames import repartition_small_input

CORPUS_DDL = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read one table of the dataset using its declared schema."""
    return spark.read.schema(CORPUS_DDL[name]).parquet(
        literal_path(f"{dataset}/{name}.parquet")
    )


def read_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the documents, repartitioning small inputs to parallelize expensive per-row work."""
    return repartition_small_input(read_corpus_table(spark, dataset, "documents"))


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(column, lit(""))


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select the standard operator input: ``doc_id``, non-null ``text`` and any extra columns."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *aliased
    )
