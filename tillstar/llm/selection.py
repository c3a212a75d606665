"""Apply keep/drop decisions to documents, shuffling only the text of affected documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, to_json, xxhash64

from tillstar.llm.key_filter import BloomFilter
from tillstar.operators.joins import left_join
from tillstar.operators.ranking import top_rows_per_group
from tillstar.operators.staging import stage_as_table


def apply_filter_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by their keep/drop decisions, preserving all columns.

    ``decisions`` has at most one row per ``doc_id``, including null. If ``stays`` is true, one row
    with that id is kept; if false, all are dropped. Documents without a decision are kept.
    """
    decisions = stage_as_table(decisions.select("doc_id", "stays"))
    doc_id = col("doc_id").cast("long")
    may_have_decision = BloomFilter(decisions.select(xxhash64(doc_id))).lets_through(
        xxhash64(doc_id)
    )
    candidates_df = docs.filter(may_have_decision).select(
        doc_id, struct("*").alias("doc")
    )
    joined_df = left_join(candidates_df, decisions, ["doc_id"], match_nulls=True)
    content_order = [xxhash64(to_json("doc"))]
    deduped_df = top_rows_per_group(
        joined_df.filter("stays"), ["doc_id"], content_order, 1, "place"
    )
    retained_df = (
        joined_df.filter(isnull("stays")).select("doc").union(deduped_df.select("doc"))
    )
    return docs.filter(~may_have_decision).union(retained_df.select("doc.*"))
