"""Voronoi partitioning for a Jaccard similarity join (based on Jacox and Samet, 2008).

Jaccard distance is a metric, and two sets match if they are within ``gap = 1 - threshold``. Each
set is assigned to the cell of its nearest pivot, or to a single outer cell if no pivot is within
``radius``. A matching pair can span a cell and a later one only if the set in the later cell is

- at most ``2 * gap`` farther from the earlier pivot than from its nearest one, and
- within ``radius + gap`` of the earlier pivot.

Both follow from the triangle inequality. Sets in that window are replicated to the earlier cell, so
every matching pair shares a cell and each cell can be joined independently and recursively.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tabflow.llm.shingles import Sets

N_PIVOTS = 8
# A split is used only if its cells contain at most this fraction of the region's candidate pairs.
MAX_PAIR_SHARE = 0.6

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VoronoiSplit:
    """Boolean masks of each member's matching pivots (``links``) and assigned ``cells``."""

    links: np.ndarray
    cells: np.ndarray


def split_region(
    sets: Sets, members: np.ndarray, pivots: np.ndarray, threshold: Fraction
) -> VoronoiSplit:
    """Assign ``members`` to cells by their distance to ``members[pivots]``.

    The comparison finds all matches of the pivots, so they are excluded from the cells. A pivot
    within ``radius`` of an earlier centre gets no cell of its own, since their overlapping windows
    would duplicate nearly every member.
    """
    distances, matches = sets.compare(members, pivots, threshold)
    gap = float(1 - threshold)
    # With radius + gap below 1, sets disjoint from a pivot are never replicated to its cell.
    radius = (1 - gap) * 2 / 3
    centres: list[int] = []
    for column, pivot in enumerate(pivots):
        if (distances[pivot, centres] > radius).all():
            centres.append(column)

    distances = distances[:, centres]
    min_distance = distances.min(axis=1, keepdims=True)
    primary_cell = np.where(
        min_distance <= radius, distances.argmin(axis=1, keepdims=True), len(centres)
    )
    in_window = (
        distances <= np.minimum(min_distance + 2 * gap, radius + gap) + _TOLERANCE
    )
    cells = np.arange(len(centres) + 1) == primary_cell
    cells[:, :-1] |= in_window & (np.arange(len(centres)) < primary_cell)
    cells[np.isin(members, members[pivots])] = False
    return VoronoiSplit(matches, cells)


def self_join_region(
    sets: Sets, members: np.ndarray, is_active: np.ndarray, threshold: Fraction
):
    """Return the matching pairs of a region that fits in memory, as two rows of set indices.

    The result may contain duplicates and may omit pairs where neither set is marked ``is_active``.
    """
    if len(members) < 2 or not is_active[members].any():
        return np.zeros((2, 0), np.int64)
    pivots = np.arange(0, len(members), -(-len(members) // N_PIVOTS))
    split = split_region(sets, members, pivots, threshold)
    pairs = [_pairs(members, pivots, split.links)]
    if (split.cells.sum(axis=0) ** 2).sum() <= MAX_PAIR_SHARE * len(members) ** 2:
        pairs += [
            self_join_region(sets, members[cell], is_active, threshold)
            for cell in split.cells.T
        ]
    else:
        active = np.flatnonzero(is_active[members])
        pairs.append(
            _pairs(members, active, sets.compare(members, active, threshold)[1])
        )
    return np.hstack(pairs)


def _pairs(members: np.ndarray, probes: np.ndarray, matches: np.ndarray) -> np.ndarray:
    rows, columns = np.nonzero(matches)
    return members[np.stack([rows, probes[columns]])[:, rows != probes[columns]]]
