"""Count byte-pair-encoding (BPE) tokens exactly, skipping merges where the result is known.

A BPE model encodes each pre-token independently. A vocabulary string does not always encode to a
single token, because other merges may take priority, so each one is encoded once up front.
Pre-tokens that match a verified single-token string are counted directly, and only the rest go
through BPE merging.
"""

import json
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tabflow.llm.arrays import sums
from tabflow.llm.corpus import doc_id, text
from tabflow.llm.tasks import chunks
from tabflow.llm.words import WHITE_SPACE, to_string_array, byte_mask, concat_text_bytes

_CHUNK_BYTES = 4 << 20
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64

_LETTERS = string.ascii_letters.encode()
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"

# Sample text that detects whether tokenization depends on context across the split points.
_PROBE_TEXT = (
    "It's  a test,\n\n of 12 345 cuts,a.b.com .\t(café\u00a0 au lait) \u0301x  "
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count each text's tokens as the ``tokenizers`` library would for this BPE ``.json`` file.

    No special tokens are added and no truncation or padding is applied. A special token's string
    within a text is encoded as that token. The file is read on the driver and broadcast to the
    executors. Tokenizers that are not plain BPE, or whose tokens can span the end of a word, are
    rejected.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_whole`` (tokens counted without
    merging). Every input row produces an output row, including duplicates and rows without an id.
    Null or empty texts have zero tokens, long texts are counted in full, other columns are
    ignored, and empty input gives an empty result. No shuffle is required.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer.to_str(), find_single_token_strings(tokenizer))
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, single_token_strings = tokenizer_broadcast.value
        counter = _CachingTokenCounter(
            Tokenizer.from_str(tokenizer_json), single_token_strings
        )
        for chunk in chunks(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **counter.count(chunk["text"])}
            )

    schema = "doc_id long, n_bytes long, n_tokens long, n_whole long"
    return docs.select(doc_id(), text()).mapInArrow(count_partition, schema)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer and validate that splitting texts into pieces preserves its output."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    if (
        model.get("type") != "BPE"
        or model.get("dropout")
        or not config["pre_tokenizer"]
    ):
        raise ValueError(
            f"{path} is not a BPE tokenizer with a pre-tokenizer and without dropout"
        )
    tokenizer = Tokenizer.from_str(
        json.dumps({**config, "truncation": None, "padding": None})
    )

    def encode(pieces: list[str]) -> list[int]:
        return [
            i
            for piece in pieces
            for i in tokenizer.encode(piece, add_special_tokens=False).ids
        ]

    probe = _PROBE_TEXT + "".join(
        f"{token['content']}  a " for token in config["added_tokens"]
    )
    if encode(_cut(pa.array([probe]))[0].to_pylist()) != encode([probe]):
        raise ValueError(f"The tokens of {path} can span the end of a word")
    return tokenizer


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token as a pre-token."""
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    candidates = {token.removesuffix(suffix) for token in tokenizer.get_vocab(False)}
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts where whitespace begins, and between a letter and a full stop or comma.

    Returns the pieces, the offsets of each text's pieces, and each text's size in bytes.
    """
    data, offsets = concat_text_bytes(texts)
    is_space = byte_mask(data, WHITE_SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        is_space[2:] & ~is_space[1:-1] & ~byte_mask(data, _UNICODE_SPACE_BYTES)[:-2]
    )
    is_boundary[1:-1] |= byte_mask(data, b".,")[1:] & byte_mask(data, _LETTERS)[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        to_string_array(data, boundaries),
        np.searchsorted(boundaries, offsets),
        np.diff(offsets),
    )


class _CachingTokenCounter:
    """Per-task token counter with an LRU cache for recurring pieces of text."""

    def __init__(self, tokenizer: Tokenizer, single_token_strings: frozenset[str]):
        self._tokenizer = tokenizer
        self._whole = single_token_strings
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._special = [
            (token.content, self._normalise(token.content)) for token in added_tokens
        ]
        self._recall = lru_cache(_MAX_CACHE_ENTRIES)(self._count_piece)

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        pieces, offsets, n_bytes = _cut(texts)
        pieces = pieces.dictionary_encode()
        piece_counts = [
            (
                self._recall(piece)
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                else self._count_piece(piece)
            )
            for piece in pieces.dictionary.to_pylist()
        ]
        n_tokens, n_whole = np.array(piece_counts, np.int64).reshape(-1, 2).T
        indices = pieces.indices.to_numpy()
        return {
            "n_bytes": n_bytes,
            "n_tokens": sums(n_tokens[indices], offsets),
            "n_whole": sums(n_whole[indices], offsets),
        }

    def _count_piece(self, piece: str) -> tuple[int, int]:
        normalised = self._normalise(piece)
        for special_token, normalised_token in self._special:
            if special_token in piece or normalised_token in normalised:
                return len(self._tokenizer.encode(piece, add_special_tokens=False)), 0
        n_whole = n_merged = 0
        for pre_token, _ in self._pre_tokenise(normalised):
            if pre_token in self._whole:
                n_whole += 1
            else:
                n_merged += len(self._merge(pre_token))
        return n_whole + n_merged, n_whole
