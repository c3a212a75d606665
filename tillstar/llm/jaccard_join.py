"""Exact Jaccard similarity self-join of documents on their word shingles.

A single signature tree over the whole corpus would prune nothing, because its upper-node bitmaps
would be saturated. Two filters with no false negatives therefore select the candidates first:

1. Overlap filter: a set with a match shares most of its shingles. Counting a sample of all shingles
   (the probes) is enough to rule out most sets for having too many unique shingles.
2. Prefix filter: matching sets share one of their rarest shingles. Each such shingle has a *hub*,
   the lowest-id set of similar size that contains it. Sets with the same hub form a *block*.

Blocks are split into partitions of bounded size. Each pair of partitions (a *tile*) is compared in
one dual-tree traversal, which emits a link count and a group per set, never the individual pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillstar.llm.batches import flatten_lists, is_run_start, mix64
from tillstar.llm.selection import apply_filter_decisions
from tillstar.llm.shingles import ShingleSets
from tillstar.llm.signature_tree import build_bitmaps, find_similar_pairs
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join, with_group_totals
from tillstar.operators.staging import stage_as_table

# Target number of sets per partition, reduced if their total token count exceeds the token budget.
_PART_SETS, _PART_TOKENS = 256, 2**18
# Probe sampling rate, as a multiple of the fraction of unique shingles a matching set may have.
_PROBE_MARGIN = 1.6


def _min_overlap(percent: int) -> Column:
    return expr(f"({percent} * n_shingles + 99) div 100")


def _find_candidates(sets: ShingleSets, percent: int) -> DataFrame:
    """Return the sets with enough shared shingles to match, with those shingles as ``tokens``."""
    n_unique = col("n_probes") - coalesce("n_shared", lit(0))
    prefiltered = stage_as_table(
        sets.distinct.join(sets.shared_probes(), "set_id", "left")
        .filter(col("n_shingles") - n_unique >= _min_overlap(percent))
        .select("set_id", "n_shingles", "copies")
    )
    with_tokens = sets.shared_tokens(prefiltered).join(prefiltered, "set_id")
    return stage_as_table(with_tokens.filter(size("tokens") >= _min_overlap(percent)))


def _add_prefix_hubs(candidates: DataFrame, percent: int) -> DataFrame:
    """Add the ``hubs`` of each set's prefix: enough of its rarest tokens to overlap any match."""
    prefix = F.slice(
        "tokens", 1, (size("tokens") - _min_overlap(percent) + 1).cast("int")
    )
    # Matching sets fall in the same or adjacent size bands, so assign each set to two bands.
    band = floor(log(101 / percent, "n_shingles"))
    postings = candidates.select(
        "set_id",
        explode(array(band, band + 1)).alias("band"),
        explode(prefix).alias("token"),
    )
    hubs = (
        postings.groupBy("token", "band")
        .agg(F.min("set_id").alias("hub"), count(lit(1)).alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    hubs_by_set = (
        lookup_join(postings, {("token", "band"): hubs}, spread_by="set_id")
        .filter(isnotnull("hub"))
        .groupBy("set_id")
        .agg(collect_set("hub").alias("hubs"))
    )
    return stage_as_table(candidates.join(hubs_by_set, "set_id"))


def _replicate_to_tiles(sets: DataFrame) -> DataFrame:
    """Partition each block and replicate each set to every tile that includes its partition."""
    members = sets.withColumn("hub", explode("hubs"))
    weight = greatest(size("tokens"), lit(_PART_TOKENS // _PART_SETS))
    oversized_blocks = (
        members.groupBy("hub")
        .agg(ceil(F.sum(weight) / _PART_TOKENS).alias("parts"))
        .filter("parts > 1")
    )
    return (
        lookup_join(members, {"hub": oversized_blocks}, spread_by="set_id")
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64("set_id", "hub"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {"left": least("part", "other"), "right": greatest("part", "other")}
        )
        .drop("parts", "other")
    )


def _merge_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a`` and ``b`` pairwise. Each group is labelled by its lowest index."""
    while (groups[a] != groups[b]).any():
        np.minimum.at(
            groups, np.maximum(groups[a], groups[b]), np.minimum(groups[a], groups[b])
        )
        while (groups != groups[groups]).any():
            groups = groups[groups]
    return groups


def _find_links_in_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Return the ``group`` representative and linked document count of each matched set in the
    tile. A pair that shares several hubs is counted only under the lowest one."""
    set_ids, sizes, copies, partition_ids = (
        tile[name].to_numpy() for name in ("set_id", "n_shingles", "copies", "part")
    )
    tokens, token_rows = flatten_lists(tile["tokens"])
    hubs, hub_rows = flatten_lists(tile["hubs"])
    is_lower = hubs < tile["hub"][0].as_py()
    lower_hubs = build_bitmaps(hubs[is_lower], hub_rows[is_lower], len(set_ids))
    # Similar sets tend to share a MinHash, so sorting by it puts them in the same subtrees.
    min_hashes = np.minimum.reduceat(
        mix64(tokens), np.flatnonzero(is_run_start(token_rows))
    )
    order = np.lexsort((sizes, min_hashes))
    sides = (
        order[partition_ids[order] == tile[side][0].as_py()]
        for side in ("left", "right")
    )

    groups = np.arange(len(set_ids))
    links = np.zeros(len(set_ids), np.int64)
    for a, b in find_similar_pairs(
        build_bitmaps(tokens, token_rows, len(set_ids)), sizes, *sides, percent
    ):
        belongs_to_hub = ~(lower_hubs[a] & lower_hubs[b]).any(axis=1)
        a, b = a[belongs_to_hub], b[belongs_to_hub]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        groups = _merge_groups(groups, a, b)
    group_ids = set_ids.copy()
    np.minimum.at(group_ids, groups, set_ids)
    return pa.table(
        {"set_id": set_ids, "group": group_ids[groups], "links": links}
    ).filter(links > 0)


def find_jaccard_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its
    connected component), ``component_size`` (in rows) and ``n_links`` (directly linked rows).

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as
    one shingle, and a text without words has no links. Each row is compared by its own text,
    regardless of id. A component whose ids are all null has a null ``component_id``.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words positive"
        )
    sets = ShingleSets(
        docs, shingle_words, _PROBE_MARGIN * max(100 - min_percent, 5) / 100
    )
    find_links = partial(_find_links_in_tile, min_percent)
    tile_links = stage_as_table(
        _replicate_to_tiles(
            _add_prefix_hubs(_find_candidates(sets, min_percent), min_percent)
        )
        .groupBy("hub", "left", "right")
        .applyInArrow(
            lambda tile: find_links(tile), "set_id long, group long, links long"
        )
    )
    components = connected_components(tile_links.select("set_id", "group"))
    set_components = stage_as_table(
        sets.distinct.join(
            components.selectExpr("node AS set_id", "component"), "set_id", "left"
        )
        .join(
            tile_links.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .withColumn("component", coalesce("component", "set_id"))
    )
    set_stats = with_group_totals(
        set_components,
        "component",
        "set_id",
        component_id=F.min("first_doc_id"),
        component_size=F.sum("copies"),
    ).selectExpr(
        "set_id",
        "component_id",
        "component_size",
        "ifnull(links, 0) + copies - 1 AS n_links",
    )
    return lookup_join(
        sets.members, {"set_id": set_stats}, spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(component_id, doc_id) AS component_id",
        "ifnull(component_size, 1) AS component_size",
        "ifnull(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the lowest-id row, with all columns, of each ``find_jaccard_components`` component.

    Filtering is by id: if several rows share the id of a linked row, at most one is kept.
    """
    decisions = (
        find_jaccard_components(docs, shingle_words, min_percent)
        .filter("component_size > 1")
        .groupBy("doc_id")
        .agg(bool_or(equal_null("doc_id", "component_id")).alias("stays"))
    )
    return apply_filter_decisions(docs, decisions)
