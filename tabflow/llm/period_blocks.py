"""Find every run in a sequence that is too long to be searched at once.

Overlapping blocks are searched as in :mod:`.periods`, which covers all periods up to twice the
n-gram length ``gram``; partial runs are then merged across blocks. Longer periods are handled as one
final scale. Only a few n-gram minimizers are retained per block, and matching pairs are extended
along the full sequence.

A *short-period run* is at least ``gram`` symbols long and has a period of at most ``gram / 2``. Its
n-grams would all tie, so they are excluded from the minimizers. A longer run with no other n-grams
crosses the boundary between two short-period runs, and is derived from their starts and ends.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np

from tabflow.llm.arrays import hash_uint64, rolling_reduce
from tabflow.llm.periods import find_runs, select_runs

GRAM = 1 << 15

# In multiples of the n-gram length. The overlap fits twice the longest period that a block covers.
_STRIDE, _OVERLAP = 12, 4
_PERIODIC_SENTINEL = np.iinfo(np.uint64).max
_COMPARE_BATCH_SIZE = 1 << 15


def find_runs_in_blocks(
    symbols: np.ndarray, min_length: int, gram: int = GRAM
) -> np.ndarray:
    """Return the same runs as :func:`.periods.find_runs`, one block at a time to limit memory."""
    partial_runs, minimizers = [], {}
    for offset in range(0, max(len(symbols) - _OVERLAP * gram, 1), _STRIDE * gram):
        block = symbols[offset : offset + (_STRIDE + _OVERLAP) * gram]
        runs = find_runs(block, min(min_length, gram))
        partial_runs.append(runs[:, runs[2] <= 2 * gram] + [[offset], [offset], [0]])
        minimizers |= {
            offset + pos: ngram_hash
            for pos, ngram_hash in _find_minimizers(block, runs, gram)
        }
    merged_runs = _merge_partial_runs(np.hstack(partial_runs))
    shifted_repeats = _find_phase_shifted_repeats(
        symbols, _select_short_period_runs(merged_runs, gram)
    )
    return select_runs(
        chain([merged_runs, _extend_pairs(symbols, minimizers)], shifted_repeats),
        min_length,
    )


def _merge_partial_runs(partial_runs: np.ndarray) -> np.ndarray:
    """Merge runs of equal period that overlap by at least one period; sort by period and start."""
    starts, ends, periods = partial_runs[:, np.lexsort(partial_runs[[1, 0, 2]])]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (periods[1:] != periods[:-1]) | (
        starts[1:] + periods[1:] > ends[:-1]
    )
    return np.stack(
        [starts[is_boundary[:-1]], ends[is_boundary[1:]], periods[is_boundary[1:]]]
    )


def _select_short_period_runs(runs: np.ndarray, gram: int) -> list[list[int]]:
    starts, ends, periods = runs
    return runs[:, (ends - starts >= gram) & (2 * periods <= gram)].T.tolist()


def _hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    return rolling_reduce(hash_uint64(symbols.astype(np.uint64)), width) >> 1


def _find_minimizers(
    block: np.ndarray, runs: np.ndarray, gram: int
) -> Iterator[tuple[int, int]]:
    """Yield the position and hash of the minimizers of every window of ``2 * gram`` symbols.

    N-grams inside short-period runs are excluded.
    """
    if len(block) < 2 * gram:
        return
    hashes = _hashes(block, gram)
    for start, end, _ in _select_short_period_runs(runs, gram):
        hashes[start : end - gram + 1] = _PERIODIC_SENTINEL
    minima = np.pad(rolling_reduce(hashes, gram + 1, np.minimum), gram)
    positions = np.flatnonzero(
        (rolling_reduce(minima, gram + 1, np.maximum) == hashes)
        & (hashes != _PERIODIC_SENTINEL)
    )
    yield from zip(positions.tolist(), hashes[positions].tolist())


def _extend_pairs(symbols: np.ndarray, minimizers: dict[int, int]) -> np.ndarray:
    """Extend matching minimizers into spans of at least two periods, comparing each span once."""
    positions = sorted(minimizers)
    positions_by_hash = defaultdict(list)
    for pos in positions:
        positions_by_hash[minimizers[pos]].append(pos)
    spans, last_ends = [], defaultdict(int)
    for earlier in positions:
        lags = np.array(positions_by_hash[minimizers[earlier]]) - earlier
        lags = lags[lags > 0]
        while len(lags):
            period, lags = int(lags[0]), lags[1:]
            later = earlier + period
            if last_ends[period] <= later:
                start = earlier - _common_prefix_length(
                    symbols[:earlier][::-1], symbols[:later][::-1]
                )
                last_ends[period] = end = later + _common_prefix_length(
                    symbols[later:], symbols[earlier:]
                )
                if end - start >= 2 * period:
                    spans.append((start, end, period))
            # Skip multiples of the period within a span, as they would find the same span again.
            lags = lags[(lags % period != 0) | (earlier + lags >= last_ends[period])]
    return np.array(spans, np.int64).reshape(-1, 3).T


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the longest common prefix of two sequences."""
    for offset in range(0, len(shorter), _COMPARE_BATCH_SIZE):
        batch = shorter[offset : offset + _COMPARE_BATCH_SIZE]
        mismatches = batch != longer[offset : offset + len(batch)]
        if mismatches.any():
            return offset + int(mismatches.argmax())
    return len(shorter)


def _find_phase_shifted_repeats(
    symbols: np.ndarray, short_period_runs: list[list[int]]
) -> Iterator[np.ndarray]:
    """Yield a span for every lag that realigns a run with its phase-shifted continuation."""
    for (start, end, period), (next_start, next_end, next_period) in pairwise(
        short_period_runs
    ):
        if period != next_period or end < next_start:
            continue
        phase = _find_subarray(
            symbols[next_start:][:period], symbols[start:][: 2 * period]
        )
        if phase is None:
            continue
        min_lag = (next_start - start - phase) % period or period
        lags = np.arange(min_lag, min(end - start, next_end - next_start) + 1, period)
        starts = np.maximum(start, next_start - lags)
        ends = np.minimum(end + lags, next_end)
        # A span that extends beyond the two runs contains a minimizer, so _extend_pairs finds it.
        can_extend = (starts > 0) & (symbols[starts - 1] == symbols[starts - 1 + lags])
        can_extend |= (ends < len(symbols)) & (
            symbols[ends % len(symbols)] == symbols[ends - lags]
        )
        yield np.stack([starts, ends, lags])[:, ~can_extend]


def _find_subarray(pattern: np.ndarray, symbols: np.ndarray) -> int | None:
    width = len(pattern)
    candidates = np.flatnonzero(
        _hashes(symbols, width) == _hashes(pattern, width)
    ).tolist()
    return next(
        (pos for pos in candidates if np.array_equal(symbols[pos:][:width], pattern)),
        None,
    )
