"""Predict missing product categories from product names and descriptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from tillstar.operators.joins import lookup_join
from tillstar.operators.staging import stage, stage_and_count

# Products whose name hash starts with one of these hex digits (3 of 16) form the test split.
_TEST_HASH_DIGITS = ("0", "1", "2")
SMOOTHING = 0.5
# Sentinel term added to every product. Its count is the number of training examples, and it
# ensures that every product is scored against every category.
_ANY_FIELD_PREFIX = "any:"


def _train_test_split() -> Column:
    """Assign the split by name hash, so versions of a product never leak across train and test."""
    hash_digit = substring(sha2(coalesce("product_name", lit("")), 256), 1, 1)
    return (
        when(isnull("product_category"), "missing")
        .when(hash_digit.isin(*_TEST_HASH_DIGITS), "test")
        .otherwise("train")
    )


def _words(column: str) -> Column:
    text = lower(coalesce(column, lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _extract_terms() -> Column:
    """Extract a product's terms, treating name and description words as separate features.

    Words are deduplicated so that a long description cannot outweigh the name.
    """
    name_words = transform(
        _words("product_name"), lambda word: concat(lit("name:"), word)
    )
    return concat(
        array(lit(_ANY_FIELD_PREFIX)), name_words, _words("product_description")
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log as an integer scaled by 1e9.

    Integer sums are order-independent, so identical texts get identical scores.
    """
    return F.round(log(value) * 1e9).cast("long")


def _predict_naive_bayes(documents: DataFrame, train_df: DataFrame) -> DataFrame:
    """Predict each document's category with multinomial naive Bayes.

    Term counts stay in DataFrames, so the vocabulary is not capped. A term's smoothed probability
    is the category's unseen-term probability times a ``gain``, so only observed (term, category)
    pairs need a row.
    """
    terms = explode("terms").alias("term")
    counts = stage(
        train_df.select("category", terms).groupBy("category", "term").count()
    )
    gain = struct(
        "category", _fixed_point_log(1 + col("count") / SMOOTHING).alias("gain")
    )
    gains, vocab_size = stage_and_count(
        counts.groupBy("term").agg(collect_list(gain).alias("gains"))
    )
    category_stats = counts.groupBy("category").agg(
        _fixed_point_log(
            F.sum(when(col("term") == _ANY_FIELD_PREFIX, col("count")))
        ).alias("prior"),
        _fixed_point_log(SMOOTHING / (F.sum("count") + SMOOTHING * vocab_size)).alias(
            "unseen"
        ),
    )
    gain_sums = (
        lookup_join(
            documents.select("product_key", terms),
            {"term": gains},
            spread_by="product_key",
        )
        .select("product_key", posexplode("gains").alias("place", "found"))
        .groupBy("product_key", "found.category")
        .agg(
            F.sum("found.gain").alias("gain"),
            count_if(col("place") == 0).alias("firsts"),
        )
    )
    # Count each of a product's in-vocabulary terms once, under the term's first category.
    known_term_count = F.sum("firsts").over(Window.partitionBy("product_key"))
    return (
        lookup_join(gain_sums, {"category": category_stats}, spread_by="product_key")
        .withColumn(
            "score", col("prior") + col("gain") + known_term_count * col("unseen")
        )
        .groupBy("product_key")
        .agg(
            max_by("category", struct("score", "category")).alias("predicted_category")
        )
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product's stored category, ``split`` and ``predicted_category``.

    A naive Bayes model is trained on the 'train' rows. Use the 'test' rows to estimate how
    accurate its predictions for the 'missing' rows are.
    """
    documents = stage(
        products.select(
            "product_key",
            "product_category",
            _train_test_split().alias("split"),
            _extract_terms().alias("terms"),
        )
    )
    # Deduplicate: a product with daily price changes has many dimension rows but should count once.
    train_df = (
        documents.filter(col("split") == "train")
        .select("product_category", "terms")
        .distinct()
    )
    predictions = _predict_naive_bayes(documents, train_df.toDF("category", "terms"))
    return documents.drop("terms").join(predictions, "product_key", "left")
