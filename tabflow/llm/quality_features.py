"""Extract language-agnostic text features from character classes, lengths and repetition."""

import string

import numpy as np
import pyarrow as pa

from tabflow.llm.arrays import (
    offsets_to_parent_indices,
    run_offsets,
    rolling_reduce,
    sums,
)
from tabflow.llm.words import TokenizedTexts

# Character classes for bytes. Unlisted ASCII counts as a symbol, and the last class is non-ASCII.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "\n",
    " \t\r",
)
_SYMBOL = len(_CHAR_CLASSES)
_BEYOND_ASCII = len(_CHAR_CLASSES) + 1
_N_CHAR_CLASSES = _BEYOND_ASCII + 1
_CHAR_CLASS_BY_CODE = {
    ord(char): class_id
    for class_id, chars in enumerate(_CHAR_CLASSES)
    for char in chars
}
_CHAR_CLASS_TABLE = bytes(
    _CHAR_CLASS_BY_CODE.get(code, _SYMBOL if code < 128 else _BEYOND_ASCII)
    for code in range(256)
)

_WORD_LENGTHS = (1, 3, 6, 12, 24)
_TEXT_LENGTHS = (3, 10, 30)
_REPEAT_WIDTHS = (1, 2, 5)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, with all values in [0, 1].

    The features are ratios and their square roots, which let a linear model respond differently to
    small and large values of the same ratio.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    char_classes = np.frombuffer(words.data.translate(_CHAR_CLASS_TABLE), np.uint8)
    text_indices = offsets_to_parent_indices(words.offsets)
    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )

    word_counts = [
        *_count_char_classes(char_classes[words.starts], text_indices, len(texts)),
        *_count_char_classes(char_classes[words.ends - 1], text_indices, len(texts)),
        *(sums(lengths <= length, words.offsets) for length in _WORD_LENGTHS),
        *(
            _count_repeated_ngrams(words, hashes, text_indices, width)
            for width in _REPEAT_WIDTHS
        ),
        sums(repeats_previous, words.offsets),
    ]
    byte_counts = _count_char_classes(
        char_classes, offsets_to_parent_indices(words.byte_offsets), len(texts)
    )
    ratios = np.vstack(
        [
            np.array(word_counts) / np.maximum(words.counts, 1),
            byte_counts / np.diff(words.byte_offsets),
            *(np.exp(-words.counts / length) for length in _TEXT_LENGTHS),
        ]
    )
    return np.ascontiguousarray(np.vstack([ratios, np.sqrt(ratios)]).T)


def _count_char_classes(
    char_classes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    counts = np.bincount(
        text_indices * _N_CHAR_CLASSES + char_classes,
        minlength=n_texts * _N_CHAR_CLASSES,
    )
    return counts.reshape(n_texts, _N_CHAR_CLASSES).T


def _count_repeated_ngrams(
    words: TokenizedTexts, hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in that text."""
    starts = words.window_starts(width)
    ngram_keys = np.sort(
        text_indices[starts] << 36
        | (rolling_reduce(hashes, width)[starts] >> 28).view(np.int64)
    )
    n_distinct = np.bincount(
        ngram_keys[run_offsets(ngram_keys)[:-1]] >> 36, minlength=len(words.counts)
    )
    return np.maximum(words.counts - width + 1, 0) - n_distinct
