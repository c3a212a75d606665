"""Similarity self-join for texts that share a blocking key and are within edit distance 2.

Small blocks are compared pairwise. To avoid that quadratic cost in large blocks, each text is
split into five segments. Two edits leave at least three segments unchanged, so only texts that
match on three segments at compatible positions become candidates. Neither method misses a pair.

Many texts can share the same segments, such as names with a common surname. Their remaining
characters must also be within two edits, so they are segmented again in the same way. Signatures
that are still skewed are split into tiles and compared across multiple tasks.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from tillstar.operators.frames import get_shuffle_partitions
from tillstar.operators.joins import lookup_join, with_group_totals
from tillstar.operators.staging import stage, stage_and_count, stage_and_observe

MAX_DISTANCE = 2
SMALL_BLOCK_SIZE = 64
_NUM_SEGMENTS = 5


def _edit_patterns(length_deltas: Sequence[int]) -> Column:
    """Enumerate all two-edit patterns: the edited segments (``one``, ``other``), the change in
    text length (``growth``), and the offset of the text between the two segments (``shift``).
    """
    patterns = [
        f"named_struct('one', {first}, 'other', {second}, 'growth', {length_delta}, 'shift', {shift})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for length_delta in length_deltas
        for shift in ([0] if second == first + 1 else range(length_delta - 1, 2))
    ]
    return expr(f"array({', '.join(patterns)})")


def _expand_signatures(texts_df: DataFrame, length_deltas: Sequence[int]) -> DataFrame:
    """Emit a row per edit pattern that could produce ``rest`` from an original shorter by one of
    ``length_deltas``. Unedited segments are hashed into ``signature``; edited ones become ``rest``.
    """
    text, first, second, shift, length_delta = map(
        col, ("rest", "one", "other", "shift", "growth")
    )
    original_length = length(text) - length_delta

    def offset(segment: Column) -> Column:
        return floor(original_length.cast("long") * segment / _NUM_SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substr(text, start + 1, end - start)

    edit_bounds = (
        offset(first),
        offset(first + 1) + shift,
        offset(second) + shift,
        offset(second + 1) + length_delta,
    )
    bounds = [lit(0), *edit_bounds, length(text)]
    prefix, first_edited, middle, second_edited, suffix = map(
        slice_text, bounds, bounds[1:]
    )
    updated_cols = {
        "signature": xxhash64(
            "signature", original_length, first, second, prefix, middle, suffix
        ),
        "rest": concat(first_edited, second_edited),
    }
    return texts_df.select("*", inline(_edit_patterns(length_deltas))).withColumns(
        updated_cols
    )


def _refine_signatures(
    original_df: DataFrame, edited_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        _expand_signatures(original_df, [0])
        .filter("shift = 0")
        .select(original_df.columns),
        _expand_signatures(edited_df, range(MAX_DISTANCE + 1)).select(
            edited_df.columns
        ),
    )


def _with_tile_counts(
    original_df: DataFrame, edited_df: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return both join sides with ``tiles`` set for hot signatures, and the hot signature count."""
    num_tiles = ceil(count(lit(1)) / tile_size).alias("tiles")
    hot_df, hot_count = stage_and_count(
        original_df.groupBy("signature").agg(num_tiles).filter("tiles > 1")
    )
    return (
        *(
            lookup_join(df, {"signature": hot_df}, "text")
            for df in (original_df, edited_df)
        ),
        hot_count,
    )


def _join_within_edit_distance(
    left_df: DataFrame, right_df: DataFrame, block_cols: list[str], *on: str
) -> DataFrame:
    candidates_df = right_df.select(*block_cols, *on, col("text").alias("other_text"))
    distance = levenshtein("text", "other_text", MAX_DISTANCE)
    return (
        left_df.select(*block_cols, *on, "text")
        .join(candidates_df, [*block_cols, *on])
        .filter(distance > 0)
        .select(
            *block_cols,
            least("text", "other_text").alias("text_a"),
            greatest("text", "other_text").alias("text_b"),
            distance.alias("distance"),
        )
    )


def _pairs_by_signature(
    texts_df: DataFrame, block_cols: list[str], tile_size: int
) -> DataFrame:
    initial_df = texts_df.select(*block_cols, "text").withColumns(
        {"signature": xxhash64(*block_cols), "rest": col("text")}
    )
    *join_sides, hot_count = _with_tile_counts(
        *_refine_signatures(initial_df, initial_df), tile_size
    )
    if hot_count:
        refined_sides = _refine_signatures(
            *(df.filter("tiles > 1") for df in join_sides)
        )
        merged_sides = (
            a.filter("tiles IS NULL").union(b).drop("tiles")
            for a, b in zip(join_sides, refined_sides)
        )
        *join_sides, _ = _with_tile_counts(*merged_sides, tile_size)

    num_tiles = coalesce("tiles", lit(1))
    key_cols = ("signature", "tile")
    tile_exprs = pmod(xxhash64("text"), num_tiles), explode(
        sequence(lit(0), num_tiles - 1)
    )
    # Set the partition count explicitly: the input is small, so AQE would coalesce it to one task.
    num_partitions = get_shuffle_partitions(texts_df.sparkSession)
    original_df, edited_df = (
        df.withColumn("tile", tile_expr).repartition(
            num_partitions, *block_cols, *key_cols
        )
        for df, tile_expr in zip(join_sides, tile_exprs)
    )
    return _join_within_edit_distance(original_df, edited_df, block_cols, *key_cols)


def find_similar_texts(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    small_block_size: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return each pair of similar texts once: the block columns, ``text_a < text_b`` and their
    edit ``distance`` of 1 or 2. Rows with a null block or text column are ignored."""
    block_cols = list(block_cols)
    texts_df = stage(
        df.select(*block_cols, col(text_col).alias("text")).dropna().distinct()
    )
    with_size_df = with_group_totals(
        texts_df, tuple(block_cols), "text", size=count(lit(1))
    )
    candidates_df, metrics = stage_and_observe(
        with_size_df.filter(col("size") > 1), largest=F.max("size")
    )

    small_blocks_df = candidates_df.filter(col("size") <= small_block_size)
    pairs_df = _join_within_edit_distance(small_blocks_df, small_blocks_df, block_cols)
    if (metrics["largest"] or 0) > small_block_size:
        large_blocks_df = candidates_df.filter(col("size") > small_block_size)
        pairs_df = pairs_df.unionByName(
            _pairs_by_signature(large_blocks_df, block_cols, small_block_size)
        )
    return pairs_df.distinct()
