"""Per-document classifier: logistic regression on surface features and indicator words."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tillstar.llm.batches import (
    LETTER_OR_DIGIT,
    Words,
    make_byte_mask,
    is_run_start,
    extract_lowercase_words,
    to_text_bytes,
)

_COUNTED_CHARACTERS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#*$%&<>=@^_~{}[]\\",
)
_BYTE_CLASS_LOOKUP = sum(
    make_byte_mask(chars) * class_id
    for class_id, chars in enumerate(_COUNTED_CHARACTERS, 1)
)

_L2_PENALTY = 0.1
_MAX_ITERATIONS = 100


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts for the classifier into lowercase words without punctuation."""
    return extract_lowercase_words(texts, made_of=LETTER_OR_DIGIT)


def _character_ratios(texts: pa.Array) -> np.ndarray:
    text_bytes = to_text_bytes(texts)
    n_classes = len(_COUNTED_CHARACTERS) + 1
    sizes = np.diff(text_bytes.offsets)
    bins = (
        np.repeat(np.arange(len(texts)) * n_classes, sizes)
        + _BYTE_CLASS_LOOKUP[text_bytes.data]
    )
    counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)
    # Smooth the ratios so that one capital or full stop in a very short text is not an outlier.
    return counts[:, 1:] / (sizes[:, None] + 100)


def _surface_features(texts: pa.Array, words: Words) -> np.ndarray:
    rows = words.rows()
    n_texts = len(texts)
    smoothed_lengths = words.counts + 10
    row_word_keys = (rows << 32) | (words.hashes & 0xFFFFFFFF)
    adjacent_repeats = np.bincount(
        rows[~is_run_start(row_word_keys)], minlength=n_texts
    )
    repeats = np.bincount(
        rows[~is_run_start(np.sort(row_word_keys))], minlength=n_texts
    )
    short_words = np.bincount(rows[words.ends - words.starts <= 3], minlength=n_texts)
    ratios = np.column_stack(
        [
            _character_ratios(texts),
            *([adjacent_repeats, repeats, short_words] / smoothed_lengths),
        ]
    )
    return np.column_stack([4 * np.sqrt(ratios), np.log10(smoothed_lengths) / 2])


def _lexical_features(words: Words, indicator_words: np.ndarray) -> np.ndarray:
    indices = pd.Index(indicator_words).get_indexer(words.hashes)
    rows = words.rows()[indices >= 0]
    n_texts = len(words.counts)
    presence = np.zeros((n_texts, len(indicator_words)))
    presence[rows, indices[indices >= 0]] = 1
    # The pooled ratio lets a word contribute even if it is too rare to learn its own weight.
    pooled_ratio = np.bincount(rows, minlength=n_texts) / (words.counts + 10)
    return np.column_stack([presence, 10 * np.sqrt(pooled_ratio)])


def extract_features(
    texts: pa.Array, word_lists: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Return a feature matrix per list of indicator word hashes. Each text's row holds character
    and repetition ratios, length and indicator word presence, all roughly of unit scale.
    """
    words = tokenize_words(texts)
    surface = _surface_features(texts, words)
    return [
        np.column_stack([surface, _lexical_features(words, indicator_words)])
        for indicator_words in word_lists
    ]


class LogisticModel(NamedTuple):
    """A fitted logistic regression."""

    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((features @ self.weights + self.bias) / 2)) / 2


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit using Newton's method, with an L2 penalty to keep weights finite on separable data."""
    feature_means = features.mean(axis=0)
    design_matrix = np.column_stack([features - feature_means, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = LogisticModel(weights, 0).probability(design_matrix)
        gradient = design_matrix.T @ (probs - labels) + _L2_PENALTY * weights
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return LogisticModel(weights[:-1], weights[-1] - feature_means @ weights[:-1])
