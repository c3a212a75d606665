"""Normalize texts into lowercase templates with typed placeholders for numbers, units and names.

"Ann walks 3.5 km" and "Bob walks 12 miles" both normalize to ``<name> walks <number> <unit>``.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import (
    LETTER_OR_DIGIT,
    TextBytes,
    Words,
    make_byte_mask,
    to_list_array,
    extract_lowercase_words,
    sizes_to_offsets,
    rolling_hashes,
    to_text_bytes,
    extract_words,
)

# Words treated as units when they follow a number (length, mass, volume, time, currency, etc.).
UNITS = """
    mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupees
    percent degree degrees mph kph watts volts joules kb mb gb
"""
# Common sentence-initial words, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given he her his how i if in is it its let no now of on one she so suppose that the their then
    there these they this to was we were what when where which while who why with you
"""

# Windows with fewer literal words are too generic, so they are matched without placeholders.
_MIN_FIXED_WORDS = 4

_DIGIT = make_byte_mask(string.digits)
_IN_NUMBER = make_byte_mask(".,:/")
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"


def _hash_words(words: str) -> np.ndarray:
    return extract_lowercase_words(pa.array([words])).hashes


_UNITS = _hash_words(UNITS)
_OPENERS = _hash_words(SENTENCE_OPENERS)
_NUMBER, _UNIT, _NAME = _hash_words("<number> <unit> <name>")


class Templates(NamedTuple):
    """Templates for a batch of texts.

    ``shapes`` holds one hash per word: its placeholder's hash if it has one, otherwise its own.
    """

    words: Words
    shapes: np.ndarray

    def window_keys(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the template hash of each word window."""
        keys = rolling_hashes(self.shapes, starts, starts + width)
        fixed_prefix_sum = sizes_to_offsets(self.shapes == self.words.hashes)
        is_generic = (
            fixed_prefix_sum[starts + width] - fixed_prefix_sum[starts]
            < _MIN_FIXED_WORDS
        )
        keys[is_generic] = rolling_hashes(
            self.words.hashes, starts[is_generic], starts[is_generic] + width
        )
        return keys

    def fillers(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the hashes of the words replaced by placeholders in each window."""
        indices = starts[:, None] + np.arange(width)
        word_hashes = self.words.hashes[indices]
        is_placeholder = self.shapes[indices] != word_hashes
        is_placeholder[width - is_placeholder.sum(axis=1) < _MIN_FIXED_WORDS] = False
        return to_list_array(word_hashes[is_placeholder], is_placeholder.sum(axis=1))


def _word_char_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of letters, digits and separators inside numbers such as 1,250.75."""
    in_word = LETTER_OR_DIGIT[data]
    separator_idx = np.flatnonzero(_IN_NUMBER[data])
    in_word[separator_idx] = (
        _DIGIT[data[separator_idx - 1]] & _DIGIT[data[separator_idx + 1]]
    )
    return in_word


def _is_capitalised(text: TextBytes) -> np.ndarray:
    in_word = _word_char_mask(text.data)
    offsets = np.append(np.flatnonzero(in_word & ~np.roll(in_word, 1)), len(in_word))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text.data)]
    words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return pc.utf8_is_title(words).to_numpy(zero_copy_only=False)


def extract_templates(texts: pa.Array) -> Templates:
    """Extract templates from a text column, discarding case, punctuation and whitespace."""
    cleaned = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    lowercased = to_text_bytes(pc.utf8_lower(cleaned))
    words = extract_words(lowercased, _word_char_mask(lowercased.data))

    capitalised_idx = np.flatnonzero(_is_capitalised(to_text_bytes(cleaned)))
    number_idx = np.flatnonzero(_DIGIT[lowercased.data[words.starts]])
    after_number_idx = np.setdiff1d(number_idx + 1, sizes_to_offsets(words.counts))
    shapes = words.hashes.copy()
    shapes[capitalised_idx[~np.isin(words.hashes[capitalised_idx], _OPENERS)]] = _NAME
    shapes[after_number_idx[np.isin(words.hashes[after_number_idx], _UNITS)]] = _UNIT
    shapes[number_idx] = _NUMBER
    return Templates(words, shapes)
