"""Recompression (Jez, 2015): locally consistent parsing of words into increasingly long symbols.

Each level has two steps. Run compression replaces each run of one symbol with a new symbol. Pair
compression then partitions the symbols into left and right, and merges each adjacent left-right
pair. Symbol ids and sides derive from content hashes, so tasks agree without a shared dictionary.

Two copies of a passage can be parsed differently only near their boundaries. To track exactly
where, each symbol stores its *reach*: the range of words that its formation depends on. A symbol is
*interior* to a window that contains its reach, and identical windows have the same interior symbols.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tabflow.llm.arrays import combine, run_offsets, hash_uint64, rolling_reduce

# Symbols are ranked by length, capped at a length that unrelated texts rarely share; then by the
# number of windows they are interior to, so that few symbols cover a text; and finally by hash.
_TELLING_LENGTH = 8
_WINDOW_BITS, _NAME_BITS = 10, 50
MAX_WINDOW = (1 << _WINDOW_BITS) - 1


@dataclass
class _Parse:
    """A symbol sequence in which symbol ``i`` spans the words ``[bounds[i], bounds[i + 1])``.

    ``reach_start`` and ``reach_end`` are non-decreasing, so the combined reach of adjacent symbols
    runs from the first symbol's ``reach_start`` to the last symbol's ``reach_end``.
    """

    names: np.ndarray
    bounds: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray
    # Indices of the symbols created by the most recent step.
    new: np.ndarray

    def merge(
        self,
        offsets: np.ndarray,
        depends_on_prev: np.ndarray,
        depends_on_next: np.ndarray,
    ):
        """Merge each group in ``offsets`` into one symbol, provisionally with its first part's id.

        The masks mark the groups whose boundaries depend on the previous or the next symbol.
        """
        first, last = offsets[:-1], offsets[1:] - 1
        return _Parse(
            self.names[first],
            self.bounds[offsets],
            self.reach_start.take(first - depends_on_prev, mode="clip"),
            self.reach_end.take(last + depends_on_next, mode="clip"),
            np.flatnonzero(last > first),
        )


def compute_window_signatures(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the highest interior symbol rank for each sliding window of ``width`` word hashes.

    A signature depends only on the words in its window, so identical windows have the same one.
    Single words count as symbols, so every window has a signature. Texts can safely be
    concatenated, because a symbol that spans two texts is interior to neither.
    """
    if len(word_hashes) < width:
        return word_hashes[:0]
    # Sparse table: entry (r, c) applies to the 2 ** r windows starting at index c.
    max_ranks = np.zeros((width.bit_length(), len(word_hashes)), np.uint64)
    for parse in _iter_parse_levels(word_hashes, width):
        first = parse.reach_end[parse.new] - width
        last = parse.reach_start[parse.new]
        is_interior = (first <= last) & (last >= 0)
        symbols = parse.new[is_interior]
        first = first[is_interior]
        last = last[is_interior]
        lengths = np.minimum(
            parse.bounds[symbols + 1] - parse.bounds[symbols], _TELLING_LENGTH
        )
        priorities = (lengths << _WINDOW_BITS | last - first).astype(np.uint64)
        ranks = priorities << _NAME_BITS | parse.names[symbols] >> 64 - _NAME_BITS
        first = np.maximum(first, 0)
        row = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        for column in (first, last + 1 - (1 << row)):
            np.maximum.at(max_ranks.ravel(), row * len(word_hashes) + column, ranks)

    for row in range(len(max_ranks) - 1, 0, -1):
        parent_row = max_ranks[row]
        child_row = max_ranks[row - 1]
        half = 1 << row - 1
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    max_word_ranks = rolling_reduce(word_hashes >> 64 - _NAME_BITS, width, np.maximum)
    return np.maximum(max_ranks[0, : len(max_word_ranks)], max_word_ranks)


def _iter_parse_levels(word_hashes: np.ndarray, width: int) -> Iterator[_Parse]:
    """Yield the parse after each step, until the average symbol length reaches the window width."""
    bounds = np.arange(len(word_hashes) + 1, dtype=np.int32)
    parse = _Parse(word_hashes, bounds, bounds[:-1], bounds[1:], bounds[:0])
    for level in range(math.ceil(math.log(width, 4 / 3))):
        yield (parse := _compress_runs(parse, word_hashes))
        yield (parse := _compress_pairs(parse, level))


def _compress_runs(parse: _Parse, word_hashes: np.ndarray) -> _Parse:
    offsets = run_offsets(parse.names)
    bounds = parse.bounds[offsets]
    # Adjacent symbols must differ if their last words or their first words differ. In that case,
    # one word of context beyond a run is enough to determine its boundary.
    same_end, same_start = (
        boundary[1:] == boundary[:-1]
        for boundary in _get_boundary_words(word_hashes, bounds)
    )
    runs = parse.merge(
        offsets, np.append(False, same_end), np.append(same_start, False)
    )
    np.minimum(runs.reach_start, bounds[:-1] - 1, out=runs.reach_start)
    np.maximum(runs.reach_end, bounds[1:] + 1, out=runs.reach_end)
    run_lengths = (offsets[runs.new + 1] - offsets[runs.new]).view(np.uint64)
    runs.names[runs.new] = combine(runs.names[runs.new], hash_uint64(run_lengths))
    return runs


def _get_boundary_words(
    word_hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes.take(bounds[1:] - 1), word_hashes.take(bounds[:-1])


def _compress_pairs(parse: _Parse, level: int) -> _Parse:
    is_right = parse.names & np.uint64(1 << level) != 0
    is_boundary = np.ones(len(is_right) + 1, bool)
    is_boundary[1:-1] = is_right[:-1] | ~is_right[1:]
    offsets = np.flatnonzero(is_boundary)
    # An unpaired right symbol depends on the previous symbol, an unpaired left symbol on the next.
    pairs = parse.merge(offsets, is_right[offsets[:-1]], ~is_right[offsets[1:] - 1])
    pairs.names[pairs.new] = combine(
        pairs.names[pairs.new], parse.names[offsets[pairs.new] + 1]
    )
    return pairs
