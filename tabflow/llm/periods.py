"""Find every run in a sequence of symbols, in roughly ``O(n log n)`` time for any input.

A *run* is a maximal periodic span: it covers at least two periods and cannot be extended in either
direction. Short periods are found by comparing the sequence with itself at each lag. Longer ones
are processed in scales from ``2k`` up to ``4k``. A run of that scale contains a window of ``2k``
symbols and, one period later, its copy. Both have the same smallest k-gram, their *minimizer*. Each
pair of equal minimizers at such a distance is therefore a seed, which is extended in both directions.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from tabflow.llm.arrays import concat_ranges, run_offsets, hash_uint64, rolling_reduce

# Minimizers start with n-grams of 2 ** 3 symbols; lag scans cover the periods below twice that.
_FIRST_LEVEL = 3
_UNIQUE = -1
_SEEDS_AT_ONCE = 1 << 14


def find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return three rows: each run's start, end and smallest period, sorted by start and period."""
    return select_runs(_find_periodic_spans(symbols), min_length)


def select_runs(span_batches: Iterable[np.ndarray], min_length: int) -> np.ndarray:
    """Filter, deduplicate and sort batches of spans into the format of :func:`find_runs`.

    The spans must be periodic and maximal, and must include every run.
    """
    runs = _distinct(
        np.hstack(
            [
                _distinct(_filter_by_min_length(batch, min_length))
                for batch in span_batches
            ]
        )
    )
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_periodic_spans(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of maximal periodic spans. Most are too short or are duplicates."""
    for lag in range(1, 2 << _FIRST_LEVEL):
        yield _scan_lag(symbols, lag)
    levels = assign_ngram_ids(symbols)
    for level in range(_FIRST_LEVEL, len(levels)):
        for earlier, later in find_seeds(levels[level], 1 << level):
            for offset in range(0, len(earlier), _SEEDS_AT_ONCE):
                batch = slice(offset, offset + _SEEDS_AT_ONCE)
                yield _extend_seeds(levels, earlier[batch], later[batch])


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, keeping the smallest period.

    The same run is found by many seeds, and also at multiples of its period.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_offsets(runs[0], runs[1])[:-1]]


def assign_ngram_ids(symbols: np.ndarray) -> list[np.ndarray]:
    """Return the n-gram id at each position for n = 1, 2, 4, ..., using prefix doubling.

    Repeated n-grams share an id exactly when they are equal. Each id is derived from the ids of
    the two halves. An n-gram that occurs once is marked ``_UNIQUE`` and excluded from later levels,
    so typical text needs only a few levels. Each level ends with a ``_UNIQUE`` sentinel.
    """
    levels: list[np.ndarray] = []
    positions, keys = np.arange(len(symbols)), symbols
    while len(positions):
        codes = pd.factorize(keys)[0]
        ngram_ids = np.full(len(symbols) + 1, _UNIQUE, np.int32)
        ngram_ids[positions] = np.where(np.bincount(codes)[codes] > 1, codes, _UNIQUE)
        left = ngram_ids[positions]
        right = ngram_ids[positions + (1 << len(levels))]
        may_repeat = np.minimum(left, right) != _UNIQUE
        positions = positions[may_repeat]
        keys = (left.astype(np.int64) << 32 | right)[may_repeat]
        levels.append(ngram_ids)
    return levels


def find_minimizers(names: np.ndarray, n_grams: int) -> np.ndarray:
    """Return the minimizer positions, including ties, of all windows that may be repeated."""
    positions = np.flatnonzero(names != _UNIQUE)
    if len(positions) < n_grams:
        return positions[:0]
    hashes = hash_uint64(names[positions].astype(np.uint64))
    is_contiguous = positions[n_grams - 1 :] - positions[: 1 - n_grams] == n_grams - 1
    minima = rolling_reduce(hashes, n_grams, np.minimum) * is_contiguous
    return positions[
        rolling_reduce(np.pad(minima, n_grams - 1), n_grams, np.maximum) == hashes
    ]


def find_seeds(names: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the earlier and later positions of equal minimizers at a distance in ``[2k, 4k)``.

    Within a run of a shorter period, equal minimizers form a dense *chain*, which would produce a
    quadratic number of pairs. But two members of one chain only find that run again, and two that
    both have a predecessor find the same span as their predecessors. Each seed therefore pairs the
    head of one chain with a member of another.
    """
    positions = find_minimizers(names, k + 1)
    if not len(positions):
        return
    # Offset positions by n-gram id so that different n-grams are too far apart to pair.
    spacing = len(names) + 4 * k
    sorted_keys = np.sort(names[positions].astype(np.int64) * spacing + positions)
    gaps = np.diff(sorted_keys, prepend=-spacing)
    ngram_offsets = run_offsets(sorted_keys // spacing)
    min_gaps = np.repeat(
        np.minimum.reduceat(gaps, ngram_offsets[:-1]), np.diff(ngram_offsets)
    )
    is_head = gaps > np.minimum(min_gaps, k)
    heads = np.flatnonzero(is_head)
    chain_ids = np.cumsum(is_head)

    for min_lag in (2 * k, 1 - 4 * k):
        starts, ends = np.searchsorted(
            sorted_keys, sorted_keys[heads] + [[min_lag], [min_lag + 2 * k]]
        )
        pairs = np.stack(
            [np.repeat(heads, ends - starts), concat_ranges(starts, ends - starts)]
        )
        seeds = (
            sorted_keys[pairs[:, chain_ids[pairs[0]] != chain_ids[pairs[1]]]] % spacing
        )
        yield seeds.min(axis=0), seeds.max(axis=0)


def _scan_lag(symbols: np.ndarray, lag: int) -> np.ndarray:
    edges = np.flatnonzero(
        np.diff(symbols[:-lag] == symbols[lag:], prepend=False, append=False)
    )
    return np.stack([edges[0::2], edges[1::2] + lag, np.full(len(edges) // 2, lag)])


def _extend_seeds(
    levels: list[np.ndarray], earlier: np.ndarray, later: np.ndarray
) -> np.ndarray:
    """Extend seeds in both directions while their period holds, halving the step at each level."""
    starts = earlier.copy()
    ends = later.copy()
    periods = later - earlier
    for level, ngram_ids in reversed(list(enumerate(levels))):
        step = 1 << level
        starts -= step * _repeats_at_period(
            ngram_ids, np.maximum(starts - step, -1), periods
        )
        ends += step * _repeats_at_period(ngram_ids, ends - periods, periods)
    return np.stack([starts, ends, periods])


def _repeats_at_period(
    names: np.ndarray, places: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    return (names[places] != _UNIQUE) & (names[places] == names[places + periods])


def _filter_by_min_length(spans: np.ndarray, min_length: int) -> np.ndarray:
    starts, ends, periods = spans
    return spans[:, ends - starts >= np.maximum(2 * periods, min_length)]
