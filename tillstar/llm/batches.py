"""Vectorized word extraction and hashing on Arrow batches, for ``mapInArrow`` operators.

Hashes are signed 64-bit integers, as in Spark. Collisions are ignored: words or passages with
equal hashes are treated as equal.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

# This much text needs tens of megabytes of working arrays, regardless of Spark's batch size.
_SLICE_BYTES = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Hashing is vectorized, eight bytes at a time. Words over this length are hashed individually.
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
# The multipliers of the SplitMix64 generator, and an odd base for polynomial hashes.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def make_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, marking the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


NOT_SPACE = ~make_byte_mask(string.whitespace)
LETTER_OR_DIGIT = make_byte_mask(string.ascii_letters + string.digits) | (
    np.arange(256) >= 128
)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to the slice size, unless the session already sets a byte limit.

    Spark defaults to up to 64 MB per batch. Each task holds several copies across the JVM and its
    Python worker, all off-heap, where they cannot spill. The setting is not restored, because
    Spark only reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES)


def slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with a few megabytes of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(is_run_start(np.cumsum(sizes) // _SLICE_BYTES))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def make_record_batch(**columns) -> pa.RecordBatch:
    """Build a record batch from named Arrow or NumPy arrays."""
    return pa.record_batch(columns)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the row index of each value."""
    return pc.list_flatten(lists).to_numpy(), pc.list_parent_indices(lists).to_numpy()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is collision-free."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _MIX_MULTIPLIERS[0]
    bits = (bits ^ (bits >> 27)) * _MIX_MULTIPLIERS[1]
    return (bits ^ (bits >> 31)).view(np.int64)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each window ``hashes[start:end]`` in time independent of the window's length."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64)).view(np.int64)
        for base in (_ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 2**64))
    )
    prefix_sums = sizes_to_offsets(hashes * powers)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


class TextBytes(NamedTuple):
    """Newline-terminated texts in a single UTF-8 byte array, with the offset of each text."""

    data: np.ndarray
    offsets: np.ndarray


def to_text_bytes(texts: pa.Array) -> TextBytes:
    """Convert a string column to ``TextBytes``. The column must not contain nulls."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return TextBytes(
        np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
    )


class Words(NamedTuple):
    """The flattened words of several texts: the hash and byte range of each word, and the word
    count of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.hashes)) - np.repeat(
            sizes_to_offsets(self.counts)[:-1], self.counts
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.hashes)
        )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data), np.int64, padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        (int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) ^ mix64(sizes)
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        blocks = (
            int64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes.view(np.uint64)[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def extract_words(text: TextBytes, word_mask: np.ndarray) -> Words:
    """Extract words as the maximal runs of bytes for which ``word_mask`` is true."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = np.ascontiguousarray(boundaries.reshape(-1, 2).T)
    counts = np.diff(np.searchsorted(starts, text.offsets))
    return Words(_hash_byte_ranges(text.data, starts, ends), starts, ends, counts)


def extract_lowercase_words(texts: pa.Array, made_of: np.ndarray = NOT_SPACE) -> Words:
    """Lowercase ASCII letters and extract words, splitting on ASCII whitespace by default."""
    text = to_text_bytes(pc.ascii_lower(texts))
    return extract_words(text, made_of[text.data])
