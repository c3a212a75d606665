"""A size-bounded Bloom filter for pruning rows before a shuffle.

It has no false negatives. More keys mean more false positives reach the exact join that follows,
so the filter size affects the cost of a job but never its result.
"""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, call_function, lit, shiftright

# 32 MB, which gives a 2% false positive rate at 25 million keys.
MAX_WORDS = 2**22
# Each key sets four bits in one word. Its low bits select the bits, and its higher bits the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


class BloomFilter:
    """A Bloom filter over a single-column DataFrame of 64-bit hashes, broadcast to the executors.

    By default it is as sparse as the size limit allows. If ``keys_per_word`` is set, the keys are
    counted first and the filter is sized for that density.
    """

    def __init__(self, keys: DataFrame, keys_per_word: int | None = None):
        key, size = keys[0], MAX_WORDS
        if keys_per_word:
            size = min(size, 1 << (keys.count() // keys_per_word).bit_length())
        bits = (
            shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
        )
        masks = (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits)
        nonzero_words = (
            keys.groupBy(
                shiftright(key, _WORD_SHIFT).bitwiseAND(size - 1).alias("word")
            )
            .agg(
                bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)).alias(
                    "bits"
                )
            )
            .toArrow()
        )
        words = np.zeros(min(size, 2 << len(nonzero_words).bit_length()), np.int64)
        np.bitwise_or.at(
            words,
            nonzero_words["word"].to_numpy() % len(words),
            nonzero_words["bits"].to_numpy(),
        )
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test keys for membership within a task. False means the key is definitely absent."""
        words = self._words.value
        masks = reduce(
            operator.or_, (1 << ((keys >> shift) & 63) for shift in _BIT_SHIFTS)
        )
        return words[(keys >> _WORD_SHIFT) & (len(words) - 1)] & masks == masks

    def lets_through(self, key: Column) -> Column:
        """Return ``may_hold`` as a column predicate."""

        @arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(keys.to_numpy()))

        return might_contain(key)
