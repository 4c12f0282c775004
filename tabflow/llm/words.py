"""Tokenize a text column into words and hash them, without creating a Python object per word."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabflow.llm.arrays import (
    to_list_array,
    combine,
    counts_to_offsets,
    concat_ranges,
    hash_uint64,
    sums,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def concat_text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, wrapping each in ``before`` and ``after``.

    Returns the bytes and the offsets of the texts. Nulls are treated as empty strings.
    """
    before, after, empty = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    content = texts.cast(pa.large_binary()).fill_null(empty)
    wrapped = pc.binary_join_element_wise(before, content, after, empty)
    _, offsets, data = wrapped.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def to_string_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from ``data`` and ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_values for code in range(256))), bool
    )


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has ``counts[t]`` words starting at
    ``offsets[t]``. Setting ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        data, self.byte_offsets = concat_text_bytes(texts, after=b" ")
        self.data = data.lower() if lower else data
        self._edges = np.flatnonzero(
            np.diff(byte_mask(self.data, separators), prepend=True)
        )
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a fast 64-bit hash of each word, deterministic across tasks.

        Collisions can be crafted, so use it to find candidates but never to test equality.
        """
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine(hash_uint64(first_blocks), lengths.view(np.uint64))

        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = blocks[self.starts[word_indices] + block_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(lengths[word_indices] - block_offsets, 8)
        ]
        tail_hashes = sums(
            combine(hash_uint64(tail_blocks), block_offsets.view(np.uint64)),
            counts_to_offsets(n_tail_blocks),
        )
        hashes[long_words] = combine(hashes[long_words], tail_hashes)
        return hashes

    def digests(
        self, span_starts: np.ndarray, span_lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return the first 128 bits of each word span's SHA-256 digest, as two int64 rows."""
        all_words = to_list_array(
            self.strings(np.arange(len(self))), np.array([0, len(self)])
        )
        joined = pc.binary_join(all_words, " ")[0].as_buffer().to_pybytes() + b" "
        byte_offsets = counts_to_offsets(self.ends - self.starts + 1)
        spans = zip(
            byte_offsets[span_starts].tolist(),
            byte_offsets[span_starts + span_lengths].tolist(),
        )
        digests = b"".join([sha256(joined[start:end]).digest() for start, end in spans])
        return np.frombuffer(digests, np.int64).reshape(-1, 4)[:, :2].T.copy()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the given words as an Arrow string array."""
        words_and_separators = to_string_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(2 * word_indices).cast(pa.string())

    def encoded(self) -> pa.DictionaryArray:
        """Return all words as a dictionary-encoded array."""
        return self.strings(np.arange(len(self))).dictionary_encode()

    def joined(self, keep_mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtered by ``keep_mask``."""
        word_indices = (
            np.arange(len(self)) if keep_mask is None else np.flatnonzero(keep_mask)
        )
        word_lists = to_list_array(
            self.strings(word_indices), np.searchsorted(word_indices, self.offsets)
        )
        return pc.binary_join(word_lists, " ")

    def in_layout(self, keep_mask: np.ndarray) -> pa.Array:
        """Drop words not in ``keep_mask`` and their trailing separators, keeping other spacing."""
        removed = np.flatnonzero(~keep_mask)
        text_ends = self.byte_offsets[1:] - 1
        starts = self.starts[removed]
        next_starts = np.append(self.starts, len(self.data))[1:]
        ends = np.minimum(next_starts[removed], text_ends[self.text_of(removed)])
        keep_bytes = np.ones(len(self.data), bool)
        keep_bytes[concat_ranges(starts, ends - starts)] = keep_bytes[text_ends] = False
        data = np.frombuffer(self.data, np.uint8)[keep_bytes]
        return to_string_array(
            data, counts_to_offsets(sums(keep_bytes, self.byte_offsets))
        )
