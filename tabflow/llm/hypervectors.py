"""Encode texts as hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1 entries. An n-gram *binds* its letter vectors by
rotating each by its distance from the end and multiplying them element-wise. The result is nearly
orthogonal to the vector of any other n-gram. A text *bundles* its n-gram vectors by summing them,
so texts that share many n-grams have high cosine similarity. Vectors are derived from code points,
so no lookup table is stored.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from tabflow.llm.arrays import combine, concat_ranges, run_offsets

# Texts are split into passages, which are processed in groups to bound memory usage.
PASSAGE_LENGTH = 1 << 16
_MAX_GROUP_PASSAGES = 64
_MAX_GROUP_LENGTH = 1 << 18
# Few n-grams repeat in scripts with thousands of letters, so a group's count matrix is batched.
_COUNTS_PER_BATCH = 1 << 21
# Sized so that the unpacked vectors fit in one core's CPU cache.
_NGRAMS_PER_BATCH = 128

# Two integers below this limit pack into one float32, so one product sums two dimensions at once.
_LANE = 1 << 12
_MAX_WEIGHT = _LANE // 4
_BIT_PAIRS = np.unpackbits(np.uint8(range(256))).reshape(256, 4, 2) @ np.float32(
    [_LANE, 1]
)

_SPACE = ord(" ")
# A prime greater than any code point.
_RADIX = 1_114_117


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for a group: ``counts`` has a row per passage and a column per n-gram."""

    # Index of each passage's source text.
    owners: np.ndarray
    # One row of code points per n-gram.
    grams: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class HypervectorSpace:
    """An encoder from n-grams of ``width`` letters to vectors of length ``dimensions``.

    Letters are lower-cased and keep their combining marks. All other characters become spaces, and
    each text is padded with a space at both ends. N-grams without a letter are ignored.
    """

    dimensions: int = 4096
    width: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            self.dimensions % 64
            or not 0 < 8 * self.width <= self.dimensions
            or self.seed < 0
        ):
            raise ValueError(
                f"{self} needs a multiple of 64 dimensions, and 8 or more per letter"
            )

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return a bit-packed vector per code point: eight entries per byte, a set bit is -1."""
        lane_seeds = combine(
            np.uint64([self.seed]), np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        return combine(lane_seeds, code_points.astype(np.uint64)[:, None]).view(
            np.uint8
        )

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bit-packed vector per n-gram. In this encoding, multiplication is XOR."""
        code_points, letter_indices = np.unique(ngrams, return_inverse=True)
        letter_vectors = self.letter_bits(code_points)
        ngram_vectors = letter_vectors[letter_indices[:, -1]]
        for shift in range(1, self.width):
            ngram_vectors ^= np.roll(letter_vectors, shift, axis=1)[
                letter_indices[:, -1 - shift]
            ]
        return ngram_vectors

    def bundle(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors for each row of ``counts``, weighted by the square root of count.

        The square root stops a few frequent n-grams from dominating. Weights are scaled by four and
        rounded to integers, so sums are exact and order-independent.
        """
        weights = np.rint(4 * np.sqrt(counts))
        return weights.sum(axis=1, keepdims=True) - 2 * _matmul_packed_bits(
            weights, self.bind(ngrams)
        )

    def count_grams(self, texts: Iterable[str]) -> Iterator[NgramCounts]:
        """Yield n-gram counts per group of passages. Passages overlap to keep boundary n-grams."""
        text_indices, passages, group_length = [], [], 0
        for text_index, text in sorted(enumerate(texts), key=lambda item: len(item[1])):
            padded = f" {text} ".ljust(self.width)
            for start in range(0, len(padded) - self.width + 1, PASSAGE_LENGTH):
                if (
                    len(passages) == _MAX_GROUP_PASSAGES
                    or group_length >= _MAX_GROUP_LENGTH
                ):
                    yield from self._count(text_indices, passages)
                    text_indices, passages, group_length = [], [], 0
                text_indices.append(text_index)
                passages.append(padded[start : start + PASSAGE_LENGTH + self.width - 1])
                group_length += len(passages[-1])
        if passages:
            yield from self._count(text_indices, passages)

    def profiles(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's vector: the sum of its passage bundles, or zero if it has no letters."""
        vectors = np.zeros((len(texts), self.dimensions))
        for group in self.count_grams(texts):
            for text_index, vector in zip(
                group.owners, self.bundle(group.grams, group.counts)
            ):
                vectors[text_index] += vector
        return vectors

    def _count(
        self, text_indices: list[int], passages: list[str]
    ) -> Iterator[NgramCounts]:
        code_points, is_letter = _normalise_code_points("".join(passages))
        windows = np.lib.stride_tricks.sliding_window_view(code_points, self.width)
        keys = windows[:, 0].astype(np.uint64)
        for position in range(1, self.width):
            keys = keys * _RADIX + windows[:, position]

        lengths = np.array([len(passage) for passage in passages])
        ngrams_per_passage = lengths - self.width + 1
        starts = concat_ranges(np.cumsum(lengths) - lengths, ngrams_per_passage)
        ngram_indices, unique_keys = pd.factorize(keys[starts], size_hint=1 << 12)
        batch_size = max(_COUNTS_PER_BATCH // len(unique_keys), 1)
        if batch_size < len(passages):
            for offset in range(0, len(passages), batch_size):
                yield from self._count(
                    text_indices[offset:][:batch_size], passages[offset:][:batch_size]
                )
            return

        ngram_positions = np.empty(len(unique_keys), np.int64)
        ngram_positions[ngram_indices] = starts
        ngram_indices += np.repeat(
            np.arange(len(passages)) * len(unique_keys), ngrams_per_passage
        )
        counts = np.bincount(ngram_indices, minlength=len(passages) * len(unique_keys))

        ngrams = windows[ngram_positions]
        has_letter = is_letter[ngrams].any(axis=1)
        counts = counts.reshape(len(passages), -1)[:, has_letter]
        yield NgramCounts(np.array(text_indices), ngrams[has_letter], counts)


def _matmul_packed_bits(weights: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Compute the exact product of integer-valued ``weights`` and a bit-packed matrix."""
    if weights.max(initial=0) > _MAX_WEIGHT:
        high, low = np.divmod(weights, _MAX_WEIGHT)
        return _MAX_WEIGHT * _matmul_packed_bits(high, bits) + _matmul_packed_bits(
            low, bits
        )
    weights = weights.astype(np.float32)
    high, low = np.zeros((2, len(weights), 4 * bits.shape[1]), np.int32)
    unpacked = np.empty((_NGRAMS_PER_BATCH, bits.shape[1], 4), np.float32)
    # N-grams are in order of appearance, shortest texts first, so later batches skip leading rows.
    first_nonzero_rows = (weights > 0).argmax(axis=0)
    segment_offsets = run_offsets(
        np.cumsum(weights.max(axis=0), dtype=int) // (_LANE - _MAX_WEIGHT)
    )
    for segment_start, segment_end in pairwise(segment_offsets):
        packed_sums = np.zeros(high.shape, np.float32)
        for start, end in pairwise(
            [*range(segment_start, segment_end, _NGRAMS_PER_BATCH), segment_end]
        ):
            first_row = first_nonzero_rows[start:end].min()
            pairs = unpacked[: end - start]
            _BIT_PAIRS.take(bits[start:end], axis=0, out=pairs, mode="clip")
            packed_sums[first_row:] += weights[first_row:, start:end] @ pairs.reshape(
                len(pairs), -1
            )
        packed_sums = packed_sums.astype(np.int32)
        high += packed_sums // _LANE
        low += packed_sums & _LANE - 1
    return np.stack([high, low], axis=2, dtype=np.float64).reshape(len(weights), -1)


def _normalise_code_points(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's normalised code point and a lookup table that flags letters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    unique_codes = np.flatnonzero(np.bincount(code_points))
    categories = np.array([unicodedata.category(chr(code))[0] for code in unique_codes])
    lowercase_codes = np.array([ord(chr(code).lower()[0]) for code in unique_codes])
    lookup = np.zeros(unique_codes[-1] + 1, np.uint32)
    lookup[unique_codes] = np.where(
        np.isin(categories, ["L", "M"]), lowercase_codes, _SPACE
    )
    is_letter = np.zeros(lookup.max() + 1, bool)
    is_letter[lowercase_codes[categories == "L"]] = True
    return lookup[code_points], is_letter
