"""Tokenize a single very long text in chunks to keep per-word memory usage low."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tabflow.llm.tasks import CHUNK_BYTES
from tabflow.llm.words import WHITE_SPACE, TokenizedTexts, to_string_array

_GAP_END = re.compile(b"[%b](?=[^%b])" % (WHITE_SPACE, WHITE_SPACE))


class LongText:
    """Chunked alternative to :class:`TokenizedTexts` for a single text, split on whitespace.

    ``symbols`` holds a four-byte token id per word. Two words share an id if and only if they are
    equal.
    """

    def __init__(self, text: pa.Array, chunk_bytes: int = CHUNK_BYTES):
        text = text.cast(pa.large_string())
        _, offsets, data = text.buffers()
        start, end = np.frombuffer(offsets, np.int64, 2, 8 * text.offset).tolist()
        chunk_starts = [start]
        while match := _GAP_END.search(data, chunk_starts[-1] + chunk_bytes, end):
            chunk_starts.append(match.end())
        self._passages = to_string_array(data, np.array([*chunk_starts, end]))

        encoded = pa.chunked_array(
            [tokens.encoded() for tokens in self._cut()]
        ).unify_dictionaries()
        self.symbols = np.concatenate(
            [chunk.indices.to_numpy() for chunk in encoded.chunks]
        )
        self.offsets = np.array([0, len(self.symbols)])

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """See :meth:`TokenizedTexts.joined`."""
        return self._rewritten(TokenizedTexts.joined, keep_mask, b" ")

    def in_layout(self, keep_mask: np.ndarray) -> pa.Array:
        """See :meth:`TokenizedTexts.in_layout`."""
        return self._rewritten(TokenizedTexts.in_layout, keep_mask, b"")

    def _cut(self) -> Iterator[TokenizedTexts]:
        return (
            TokenizedTexts(self._passages.slice(i, 1))
            for i in range(len(self._passages))
        )

    def _rewritten(
        self,
        rewrite: Callable[[TokenizedTexts, np.ndarray], pa.Array],
        keep_mask: np.ndarray,
        separator: bytes,
    ) -> pa.Array:
        data = bytearray()
        for tokens in self._cut():
            chunk = rewrite(tokens, keep_mask[: len(tokens)])[0].as_buffer()
            keep_mask = keep_mask[len(tokens) :]
            if data and chunk.size:
                data += separator
            data += chunk
        return to_string_array(data, np.array([0, len(data)]))
