"""Item co-occurrence counts across baskets, computed as a tiled item-by-item matrix.

Items are hashed into ranges of a few hundred, and each pair of ranges defines a *tile*. A basket
emits one row per tile it contributes to, containing its items from both ranges. A basket with
thousands of items therefore produces only a few rows, and its millions of pairs are materialized
only as matrix entries during each task's matrix multiplication.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillstar.operators.frames import get_shuffle_partitions
from tillstar.operators.joins import with_group_totals
from tillstar.operators.staging import stage


def _build_incidence_matrix(item_lists: pa.Array) -> pd.DataFrame:
    """Build a binary incidence matrix with one row per list and one column per distinct item."""
    items, col_indices = np.unique(
        pc.list_flatten(item_lists).to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(item_lists), len(items)))
    matrix[pc.list_parent_indices(item_lists).to_numpy(), col_indices] = 1
    return pd.DataFrame(matrix, columns=items)


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> pd.DataFrame:
    """Sum one tile's co-occurrence counts across batches. Each pair is counted in only one cell."""
    counts, is_diagonal = pd.DataFrame(), False
    for batch in batches:
        weighted_incidence = (
            _build_incidence_matrix(batch["low_items"]).T * batch["baskets"].to_numpy()
        )
        batch_counts = weighted_incidence @ _build_incidence_matrix(batch["high_items"])
        counts = (
            batch_counts
            if counts.empty
            else counts.add(batch_counts, fill_value=0).fillna(0)
        )
        is_diagonal = batch["low"][0] == batch["high"][0]
    if is_diagonal:
        return counts * np.less.outer(
            counts.index.to_numpy(), counts.columns.to_numpy()
        )
    return counts


def _extract_frequent_pairs(
    min_count: int, counts: pd.DataFrame
) -> dict[str, np.ndarray]:
    row_indices, col_indices = np.nonzero(counts.to_numpy() >= min_count)
    a, b = np.sort([counts.index[row_indices], counts.columns[col_indices]], axis=0)
    return {
        "a": a,
        "b": b,
        "baskets": counts.to_numpy()[row_indices, col_indices].astype(np.int64),
    }


def _partner_counts(counts: pd.DataFrame) -> dict[str, np.ndarray]:
    partners = pd.concat([(counts > 0).sum(axis=axis) for axis in (0, 1)])
    return {"item": partners.index.to_numpy(), "partners": partners.to_numpy()}


class PairMatrix:
    """Co-occurrence matrix of ``basket_items_df`` (``basket``, ``item``), plus precomputed counts
    from other baskets in ``pair_counts_df`` (``a``, ``b``, ``baskets``, with ``a < b``).
    """

    def __init__(
        self, basket_items_df: DataFrame, pair_counts_df: DataFrame, num_ranges: int
    ):
        def hash_to_range(item_col: str) -> Column:
            return pmod(xxhash64(item_col), lit(num_ranges))

        def build_tile_side(range_id: Column, items: Column) -> Column:
            return struct(range_id.alias("range"), items.alias("items"))

        basket_ranges_df = basket_items_df.groupBy(
            "basket", hash_to_range("item").alias("range")
        ).agg(collect_list("item").alias("items"))
        basket_tiles_df = (
            with_group_totals(
                stage(basket_ranges_df),
                "basket",
                "range",
                touched=collect_list("range"),
            )
            .withColumn("other", explode("touched"))
            .groupBy("basket", sort_array(array("range", "other")))
            .agg(
                collect_list(build_tile_side(col("range"), col("items"))).alias("sides")
            )
            .select("sides", lit(1).alias("baskets"))
        )
        pair_tiles_df = pair_counts_df.select(
            array(
                *(
                    build_tile_side(hash_to_range(name), array(name))
                    for name in ("a", "b")
                )
            ),
            "baskets",
        )
        low = array_min("sides")
        high = array_max("sides")
        self._cells = (
            basket_tiles_df.union(pair_tiles_df)
            .select(low["range"], high["range"], low["items"], high["items"], "baskets")
            .toDF("low", "high", "low_items", "high_items", "baskets")
        )

    def pairs(self, min_count: int) -> DataFrame:
        """Return item pairs (``a < b``) whose shared ``baskets`` count is at least ``min_count``."""
        return self._from_each_tile(
            partial(_extract_frequent_pairs, min_count), "a long, b long, baskets long"
        )

    def partner_counts(self) -> DataFrame:
        """Return partial counts of co-occurring items. Sum ``partners`` by ``item`` for the totals."""
        return self._from_each_tile(_partner_counts, "item long, partners long")

    def _from_each_tile(
        self, summary_fn: Callable[[pd.DataFrame], dict], output_schema: str
    ) -> DataFrame:
        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(summary_fn(_count_cooccurrences(batches)))

        # Set the partition count explicitly: the input is small, so AQE would coalesce it to one task.
        num_partitions = get_shuffle_partitions(self._cells.sparkSession)
        tiles = self._cells.repartition(num_partitions, "low", "high").groupBy(
            "low", "high"
        )
        return tiles.applyInArrow(process_tile, output_schema)
