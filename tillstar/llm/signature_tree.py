"""Signature trees over token sets, with a dual-tree traversal to find similar pairs.

Each leaf stores one set as a bitmap. Each internal node stores the OR of its leaves' bitmaps and
the range of their set sizes. The overlap of two nodes' bitmaps is an upper bound for any two sets
below them, so a pair of subtrees is pruned when its bound falls below the similarity threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
# Maximum number of bitmap words held in one traversal step.
_WORDS_PER_CHUNK = 2**19


class Level(NamedTuple):
    """The nodes at one tree level. The children of node ``i`` start at index ``i * _FAN_OUT``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_bitmaps(tokens: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Build a bitmap for each of ``count`` token sets. Every token in at least two sets gets its
    own bit, so overlaps are exact; other tokens need no bit."""
    _, codes, freqs = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = freqs > 1
    bits = (np.cumsum(is_shared) - 1)[codes][is_shared[codes]]
    rows = rows[is_shared[codes]]
    bitmaps = np.zeros((count, is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(bitmaps, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64))
    return bitmaps


def _build_levels(leaves: Level, height: int) -> list[Level]:
    levels = [leaves]
    for _ in range(height):
        bitmaps, min_sizes, max_sizes = levels[-1]
        child_offsets = np.arange(0, len(bitmaps), _FAN_OUT)
        levels.append(
            Level(
                np.bitwise_or.reduceat(bitmaps, child_offsets),
                np.minimum.reduceat(min_sizes, child_offsets),
                np.maximum.reduceat(max_sizes, child_offsets),
            )
        )
    return levels


def _may_link(
    one: Level, other: Level, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether the Jaccard upper bound (maximum overlap over minimum union) reaches
    ``percent``. The bound is exact for two leaves."""
    common = np.bitwise_count(one.bitmaps[a] & other.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(common, np.minimum(one.largest[a], other.largest[b]))
    union = (
        np.maximum(one.smallest[a], overlap)
        + np.maximum(other.smallest[b], overlap)
        - overlap
    )
    return 100 * overlap >= percent * union


def find_similar_pairs(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, all pairs of sets from ``left`` and ``right`` with Jaccard similarity of
    at least ``percent``. The sides must be disjoint or identical; each pair is yielded once.

    Each side's tree is built in input order, so pruning works best if similar sets are adjacent.
    """
    is_self_join = np.array_equal(left, right)
    height = 0
    while _FAN_OUT ** (height + 1) < max(len(left), len(right)):
        height += 1
    left_tree, right_tree = (
        _build_levels(Level(bitmaps[side], sizes[side], sizes[side]), height)
        for side in (left, right)
    )
    a_offsets, b_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    chunk_size = max(1, _WORDS_PER_CHUNK // (bitmaps.shape[1] * _FAN_OUT**2))

    root = np.zeros(1, np.int64)
    stack = [(height, root, root)]
    while stack:
        level, a, b = stack.pop()
        a, b = (a[:, None] * _FAN_OUT + a_offsets).ravel(), (
            b[:, None] * _FAN_OUT + b_offsets
        ).ravel()
        is_valid = (a < len(left_tree[level].bitmaps)) & (
            b < len(right_tree[level].bitmaps)
        )
        if is_self_join:
            is_valid &= a <= b if level else a < b
        a, b = a[is_valid], b[is_valid]
        is_candidate = _may_link(left_tree[level], right_tree[level], a, b, percent)
        a, b = a[is_candidate], b[is_candidate]
        if level:
            starts = range(0, len(a), chunk_size)
            stack += [
                (level - 1, a[i : i + chunk_size], b[i : i + chunk_size])
                for i in starts
            ]
        else:
            yield left[a], right[b]
