"""Brute-force reference implementation of periodic run detection that tries every period."""

import re
from collections.abc import Sequence

import numpy as np


def find_reference_runs(
    words: Sequence, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every run, sorted by start, then period."""
    word_ids = {word: index for index, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        for match in re.finditer(
            b"\1\1*", (symbols[:-period] == symbols[period:]).tobytes()
        ):
            length = len(match[0]) + period
            if length >= max(min_length, 2 * period):
                periods.setdefault((match.start(), length), period)
    runs = ((start, length, period) for (start, length), period in periods.items())
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_runs(
    words: Sequence[str], runs: Sequence[tuple[int, int, int]]
) -> list[str]:
    dropped = {
        start + offset
        for start, length, period in runs
        for offset in range(period, length)
    }
    return [word for position, word in enumerate(words) if position not in dropped]
