"""Broadcast a BPE tokenizer from the ``tokenizers`` library for use in Spark tasks."""

import os
import re
import string
from array import array
from collections.abc import Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstar.llm.batches import make_byte_mask, to_list_array, sizes_to_offsets
from tillstar.llm.chunks import ID_BYTES

# Split before the last space preceding a word, and before punctuation that follows a letter.
_LETTER = make_byte_mask(string.ascii_letters)
_PUNCTUATION = make_byte_mask(".,;:!?")
_WORD_START = re.compile(r"(?= \S)|(?<=[A-Za-z])(?=[.,;:!?])")
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = "It's  a Test:\n  12 345, déjà vu \t<|endoftext|> don 't go, ok?! "
# These limits keep the cache at about 80 MB per Python worker.
_CACHED_WORDS, _LONGEST_CACHED = 500_000, 64


def resolve_tokenizer_path(filename: str) -> str:
    """Resolve a filename against the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the index of each text's first word."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    joined = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(joined, np.uint8)
    is_start = np.zeros(len(joined) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
    is_start[offsets - 1] = False
    is_start[1:-1] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


class SharedTokenizer:
    """A tokenizer loaded on the driver and broadcast to the executors.

    It does not add special tokens, truncate or pad. The tokenizer must not merge across word
    boundaries, because each worker caches token IDs per word.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab = pa.array(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
        # Each worker deserializes a broadcast once, so its cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, vocab, {}))
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if array("i", self.encode(_PROBE_TEXT)).tolist() != expected_ids:
            raise ValueError(
                f"The tokenizer in {path} does not encode words independently"
            )

    def encode(self, text: str) -> bytes:
        """Encode one text into token IDs packed as 32-bit integers."""
        return b"".join(self._packed_ids(_WORD_START.split(text)))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a column into a list of token IDs."""
        words, word_offsets = _split_words(texts)
        ids = unpack_token_ids(self._packed_ids(words.dictionary.to_numpy(False))).take(
            words.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs into text, keeping special tokens."""
        tokenizer, vocab, _ = self._shared.value
        if tokenizer.decoder is not None:
            texts = (
                tokenizer.decode(row_ids, skip_special_tokens=False)
                for row_ids in ids.to_pylist()
            )
            return pa.array(texts, pa.string())
        # Without a decoder, the library joins tokens with spaces, which is faster in Arrow.
        sizes = pc.list_value_length(ids).to_numpy()
        return pc.binary_join(to_list_array(vocab.take(ids.flatten()), sizes), " ")

    def _packed_ids(self, words: Sequence[str]) -> list[bytes]:
        tokenizer, _, cache = self._shared.value
        if len(cache) > _CACHED_WORDS:
            # Evict the newest entries, since the words cached first tend to be the most frequent.
            for word in list(islice(cache, _CACHED_WORDS * 3 // 4, None)):
                del cache[word]

        def encode_and_cache(word: str) -> bytes:
            packed = array(
                "i", tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
            if len(word) <= _LONGEST_CACHED:
                cache[word] = packed
            return packed

        return [cache.get(word) or encode_and_cache(word) for word in words]


def unpack_token_ids(encodings: Sequence[bytes]) -> pa.ListArray:
    """Convert packed token IDs to an Arrow list array."""
    sizes = np.fromiter(map(len, encodings), np.int64) // ID_BYTES
    return to_list_array(np.frombuffer(b"".join(encodings), np.int32), sizes)
