"""Content-defined chunking of text, and merging of token ids across chunk boundaries."""

import re
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import xxhash

# A chunk ends where the rolling hash falls below a threshold, so a passage splits the same way
# wherever it appears. Boundaries too close to the previous candidate are skipped, as are those
# deep inside a word, where merging would have to re-encode the entire word.
_WORD_START = re.compile(r" \S")
_WINDOW_CHARS = 32
_MEAN_CHARS = 512
_MIN_CHARS = 64
_CHAR_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([code])) for code in range(256)], np.uint32
)

ID_BYTES = 4


def split_into_chunks(text: str) -> list[str]:
    """Split text into chunks, which may end mid-word. Empty text yields one empty chunk."""
    low_bytes = np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4]
    prefix_sums = _CHAR_HASHES.take(low_bytes).cumsum(dtype=np.uint32)
    window_hashes = prefix_sums[_WINDOW_CHARS:] - prefix_sums[:-_WINDOW_CHARS]
    candidates = (
        np.flatnonzero(window_hashes < 2**32 // _MEAN_CHARS) + _WINDOW_CHARS
    ).tolist()
    boundaries = [
        pos
        for prev_pos, pos in pairwise([0, *candidates])
        if pos - prev_pos >= _MIN_CHARS
        and _WORD_START.search(text, pos - _WINDOW_CHARS, pos)
    ]
    return [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]


def fingerprint_chunks(chunks: Iterable[str]) -> np.ndarray:
    """Return the 64-bit hash of each chunk."""
    return np.frombuffer(
        b"".join(xxhash.xxh3_64_digest(chunk.encode()) for chunk in chunks), np.int64
    )


def _seek_words_backward(text: str, pos: int, count: int) -> int:
    """Return the start of the ``count``-th word before ``pos``, including its leading space."""
    start = pos - 1
    while count and start > 0:
        start = text.rfind(" ", 0, start)
        count -= not text[start + 1].isspace()
    return max(start, 0)


def _seek_words_forward(text: str, pos: int, count: int, limit: int) -> int:
    """Return the start of the ``count``-th word after ``pos``, including its leading space, or
    ``limit`` if there are too few words."""
    end = pos
    while count and end >= 0:
        end = text.find(" ", end + 1, limit - 1)
        count -= not text[end + 1].isspace()
    return limit if end < 0 else end


def merge_token_ids(
    segments: Iterable[tuple[str, bytes]], encode: Callable[[str], bytes]
) -> bytes:
    """Merge consecutive, separately encoded segments into the packed token ids of the full text.

    At each boundary, a window of words is re-encoded and widened until it agrees with the existing
    ids: each half matches the ids on its side, and encoding across the boundary changes neither
    the first nor the last id. In the worst case, the window covers all the text so far.
    """
    texts, encodings = zip(*segments)
    text = "".join(texts)
    ids = bytearray(encodings[0])
    boundary = len(texts[0])
    for segment, segment_ids in zip(texts[1:], encodings[1:]):
        limit, n_words = boundary + len(segment), 2
        while True:
            start = _seek_words_backward(text, boundary, n_words)
            end = _seek_words_forward(text, boundary, n_words, limit)
            tail, head, window_ids = map(
                encode, (text[start:boundary], text[boundary:end], text[start:end])
            )
            first_matches = start == 0 or (
                tail and window_ids[:ID_BYTES] == tail[:ID_BYTES]
            )
            last_matches = end == limit or (
                head and window_ids[-ID_BYTES:] == head[-ID_BYTES:]
            )
            if start == 0:
                ids[:] = tail
            if (
                first_matches
                and last_matches
                and ids.endswith(tail)
                and segment_ids.startswith(head)
            ):
                break
            n_words *= 2
        ids[len(ids) - len(tail) :] = window_ids + segment_ids[len(head) :]
        boundary = limit
    return bytes(ids)
