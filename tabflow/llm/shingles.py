"""Represent documents as sets of word shingles and compare them by exact Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from tabflow.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    rolling_reduce,
    sums,
)
from tabflow.llm.words import TokenizedTexts

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Sets:
    """A batch of shingle sets. A shingle is ``width`` lowercased words, or a whole shorter text."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Sets":
        """Encode shingles as collision-free integer ids, comparable only within this batch."""
        return cls._distinct(TokenizedTexts(texts, lower=True), width)[0]

    @classmethod
    def hashed(cls, words: TokenizedTexts, width: int) -> "Sets":
        """Hash shingles consistently across tasks. Colliding shingles remain separate elements."""
        sets, positions = cls._distinct(words, width)
        hashes = rolling_reduce(_pad_word_values(words, words.hashes(), width), width)
        return cls(hashes[positions].view(np.int64), sets.offsets)

    @classmethod
    def _distinct(cls, words: TokenizedTexts, width: int) -> tuple["Sets", np.ndarray]:
        word_ids = words.encoded().indices.to_numpy().astype(np.int64) + 1
        shingle_ids = rolling_reduce(
            _pad_word_values(words, word_ids, width), width, _encode_pairs
        )
        text_starts = words.offsets[:-1] + np.arange(len(words.counts)) * (width - 1)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        positions = concat_ranges(text_starts, counts)
        offsets = counts_to_offsets(counts)
        is_duplicate = pd.Index(
            _encode_pairs(offsets_to_parent_indices(offsets), shingle_ids[positions])
        ).duplicated()
        positions = positions[~is_duplicate]
        offsets = counts_to_offsets(sums(~is_duplicate, offsets))
        return cls(shingle_ids[positions], offsets), positions

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def compare(
        self, set_indices: np.ndarray, probes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard distances and a match mask for ``set_indices`` vs ``set_indices[probes]``.

        Matching uses integer arithmetic, so a pair exactly at the similarity threshold matches.
        """
        sizes = self.sizes[set_indices]
        intersection = self._intersections(set_indices, sizes, probes)
        union = sizes[:, None] + sizes[probes] - intersection
        return (
            1 - intersection / union,
            intersection * threshold.denominator >= union * threshold.numerator,
        )

    def _intersections(
        self, set_indices: np.ndarray, sizes: np.ndarray, probes: np.ndarray
    ):
        """Compute intersection sizes as dot products of indicator vectors over shared shingles."""
        values = self.values[concat_ranges(self.offsets[set_indices], sizes)]
        order = np.argsort(values)
        doc_freq = np.diff(run_offsets(values[order]))
        rows = np.repeat(np.arange(len(set_indices)), sizes)[
            order[np.repeat(doc_freq > 1, doc_freq)]
        ]
        offsets = counts_to_offsets(doc_freq[doc_freq > 1])

        intersection = np.zeros((len(set_indices), len(probes)), np.int64)
        block_size = max(_MATRIX_CELLS // len(set_indices), 1)
        for start in range(0, len(offsets) - 1, block_size):
            block_offsets = offsets[start : start + block_size + 1]
            indicators = np.zeros(
                (len(set_indices), len(block_offsets) - 1), np.float32
            )
            indicators[
                rows[block_offsets[0] : block_offsets[-1]],
                offsets_to_parent_indices(block_offsets),
            ] = 1
            intersection += (indicators @ indicators[probes].T).astype(np.int64)
        intersection[probes, np.arange(len(probes))] = sizes[probes]
        return intersection


def _pad_word_values(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> np.ndarray:
    """Zero-pad the per-word values after each text so that short texts still form one shingle."""
    return np.insert(values, np.repeat(words.offsets[1:], width - 1), 0)


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Map each distinct pair to a unique integer, factorising large inputs to avoid overflow."""
    if int(first.max(initial=0) + 1) * int(second.max(initial=0) + 1) >= 1 << 63:
        first, second = (
            pd.factorize(ids)[0] if ids.max() >= 1 << 31 else ids
            for ids in (first, second)
        )
    return first * (second.max(initial=0) + 1) + second
