"""Stable shard assignment using weighted rendezvous hashing.

Each (key, shard) pair is scored by its hash, and the key goes to the highest-scoring shard. Adding
a shard only moves records to it, and setting a shard's weight to 0 only moves records out of it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_divide,
    xxhash64,
)

from tillstar.llm.expressions import let


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's zero-based shard. Expected shard sizes are proportional to ``weights``.

    The key is hashed as a string, so changing its type does not move it. Null is a valid key.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError(
            "Weights must not be negative, and one at least must be positive"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 11) + 1) / 2.0**53
            score = try_divide(log(uniform), weight)
            return struct(score.alias("score"), shard.alias("shard"))

        return array_max(transform(lit([*map(float, weights)]), score_shard))["shard"]

    return let(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    records: DataFrame,
    key_col: str,
    weights: Sequence[float],
    id_col: str = "doc_id",
    cells_per_shard: int = 512,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` (position within the shard), replacing any existing
    columns with those names. Rows with equal keys go to the same shard.

    Slots are consecutive from 0, in a deterministic pseudorandom order based on ``id_col``;
    duplicate rows each get a slot. To avoid processing a whole shard in one task, it is split into
    buckets (cells) that are numbered independently, then offset by the preceding cells' sizes.
    """
    sort_key = xxhash64(col(id_col).cast("string"), lit("slot"))
    bucketed_df = records.select(
        struct("*").alias("record"),
        shard_for_key(col(key_col), weights).alias("shard"),
        pmod(sort_key, lit(cells_per_shard)).alias("cell"),
        sort_key.alias("order"),
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    cell_offsets = (
        bucketed_df.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", (cumulative_count - col("count")).alias("first_slot"))
    )
    row_hash = xxhash64(to_json("record"))
    row_number = F.row_number().over(
        Window.partitionBy("shard", "cell").orderBy("order", row_hash)
    )
    other_columns = (
        name for name in records.columns if name.lower() not in ("shard", "slot")
    )
    return bucketed_df.join(cell_offsets, ["shard", "cell"]).select(
        *(col("record")[name].alias(name) for name in other_columns),
        "shard",
        (col("first_slot") + row_number - 1).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and
    ``part``. Each part holds consecutive slots, so multiple tasks can write one shard.
    """
    parts = sharded_df.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_df = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)
