"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact maximum inner product search.

Each vector is split into two subvectors, each quantized to the nearest codeword in its codebook.
The two codewords identify the vector's cell. A subvector's score is at most its codeword's score
plus the query norm times the codeword's radius, and the two bounds sum to an upper bound for the
cell. Cells are probed in descending order of bound until no remaining cell can contain a better
row. Poor codebooks therefore slow down the search but never affect its results.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np

from tabflow.llm.arrays import counts_to_offsets

# Sentinel for an empty result slot, lower than any inner product.
NO_SCORE = np.iinfo(np.int64).min

_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 512
# Bounds are padded by this fraction of the maximum possible score to absorb rounding errors.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Codebooks:
    """Two codebooks of equal size, one for each subvector."""

    words: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> "Codebooks":
        """Run k-means in each subspace. ``sample`` must have at least one row."""
        return cls(
            tuple(
                _k_means(subvectors, n_codewords)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def n_words(self) -> int:
        return len(self.words[0])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_codes, second_codes = map(
            _nearest, _split_subvectors(vectors), self.words
        )
        return first_codes * self.n_words + second_codes

    def distances(self, vectors: np.ndarray, cells: np.ndarray) -> Iterator[np.ndarray]:
        """For each subspace, yield the distances from the subvectors to their assigned codewords."""
        for subvectors, codewords, codes in zip(
            _split_subvectors(vectors), self.words, np.divmod(cells, self.n_words)
        ):
            yield np.linalg.norm(subvectors - codewords[codes], axis=1)

    def half_bounds(
        self,
        queries: np.ndarray,
        codes: Sequence[np.ndarray],
        radii: Sequence[np.ndarray],
    ) -> Iterator[np.ndarray]:
        """For each subspace, yield upper bounds on query scores within the given codewords' radii."""
        for subvectors, codewords, sub_codes, sub_radii in zip(
            _split_subvectors(queries), self.words, codes, radii
        ):
            padded_radii = sub_radii + _TOLERANCE * (
                sub_radii + np.linalg.norm(codewords, axis=1)[sub_codes]
            )
            yield (subvectors @ codewords.T)[:, sub_codes] + np.outer(
                np.linalg.norm(subvectors, axis=1), padded_radii
            )


@dataclass(frozen=True)
class Points:
    """Integer vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Points":
        return Points(self.ids[index], self.labels[index], self.vectors[index])


class TopKBuffers:
    """Tracks the top ``n_best`` rows per query and score window, by descending score and then id.

    ``lower_bounds`` and ``upper_bounds`` are inclusive and have shape ``(n_queries, n_windows)``.
    """

    def __init__(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray, n_best: int):
        self.lows, self.highs = lower_bounds, upper_bounds
        self.scores = np.full((*lower_bounds.shape, n_best), NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def needed(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the minimum score to enter each window, or an unreachable one if its range is empty."""
        min_scores = np.maximum(
            self.lows[query_indices], self.scores[query_indices, :, -1]
        )
        return np.where(min_scores <= self.highs[query_indices], min_scores, ~NO_SCORE)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge scored candidates into the top-k buffers of their queries."""
        eligible = (self.needed(query_indices) <= scores[:, None]) & (
            scores[:, None] <= self.highs[query_indices]
        )
        # Duplicate vectors can produce thousands of ties, and only those with smaller ids qualify.
        kth_scores = self.scores[query_indices, :, -1]
        kth_ids = self.ids[query_indices, :, -1]
        eligible &= (scores[:, None] > kth_scores) | (ids[:, None] < kth_ids)
        candidates, windows = np.nonzero(eligible)
        n_windows, n_best = self.scores.shape[1:]
        buffer_scores = self.scores.reshape(-1, n_best)
        buffer_ids = self.ids.reshape(-1, n_best)
        buffer_indices = query_indices[candidates] * n_windows + windows
        changed = np.unique(buffer_indices)

        buffer_indices = np.append(buffer_indices, np.repeat(changed, n_best))
        scores = np.append(scores[candidates], buffer_scores[changed])
        ids = np.append(ids[candidates], buffer_ids[changed])
        order = np.lexsort((ids, ~scores, buffer_indices))
        top_k = order[
            np.searchsorted(buffer_indices[order], changed)[:, None] + np.arange(n_best)
        ]
        buffer_scores[changed], buffer_ids[changed] = scores[top_k], ids[top_k]


class MultiIndex:
    """Inverted lists for a set of points, covering only the codewords in use and their radii."""

    def __init__(self, codebooks: Codebooks, points: Points, cells: np.ndarray):
        self._codebooks = codebooks
        self._rows = points[np.lexsort((points.ids, cells))]
        self._longest = np.linalg.norm(points.vectors, axis=1).max()
        self._codes, local_codes = zip(
            *map(np.unique_inverse, np.divmod(cells, codebooks.n_words))
        )
        n_first, n_second = map(len, self._codes)
        local_cells = local_codes[0] * n_second + local_codes[1]
        self._offsets = counts_to_offsets(
            np.bincount(local_cells, minlength=n_first * n_second)
        )
        self._radii = np.zeros(n_first), np.zeros(n_second)
        for subspace_args in zip(
            self._radii, local_codes, codebooks.distances(points.vectors, cells)
        ):
            np.maximum.at(*subspace_args)

    def search(self, queries: Points, results: TopKBuffers, same_label: bool) -> int:
        """Fill ``results`` with each query's top matches, excluding the query itself.

        Matches share the query's label if ``same_label`` is true, and have a different one otherwise.
        All queries advance together, probing more cells each round, so that queries probing the same
        cell are scored in one matrix product. Returns the number of scores computed.
        """
        bounds = self._codebooks.half_bounds(queries.vectors, self._codes, self._radii)
        cell_iterators = dict(enumerate(map(cells_by_bound, *bounds)))
        n_scored, n_probes = 0, 1
        while cell_iterators:
            min_scores = (
                results.needed(np.array(list(cell_iterators))).min(axis=1).tolist()
            )
            probe_mask = np.zeros((len(self._offsets) - 1, len(queries.ids)), bool)
            for query, min_score in zip(list(cell_iterators), min_scores):
                cells = [
                    cell
                    for bound, cell in islice(cell_iterators[query], n_probes)
                    if bound >= min_score
                ]
                probe_mask[cells, query] = True
                if len(cells) < n_probes:
                    del cell_iterators[query]
            for cell in np.flatnonzero(probe_mask.any(axis=1)):
                query_indices = np.flatnonzero(probe_mask[cell])
                start, end = self._offsets[cell : cell + 2]
                n_scored += len(query_indices) * (end - start)
                for batch_start in range(start, end, _ROWS_PER_BATCH):
                    candidates = self._rows[
                        batch_start : min(batch_start + _ROWS_PER_BATCH, end)
                    ]
                    self._score(
                        queries[query_indices],
                        query_indices,
                        candidates,
                        results,
                        same_label,
                    )
            n_probes *= 4
        return n_scored

    def _score(
        self,
        queries: Points,
        query_indices: np.ndarray,
        candidates: Points,
        results: TopKBuffers,
        same_label: bool,
    ) -> None:
        # Matrix products are much faster in float64 than in int64, and are exact below 2 ** 53.
        score_bound = self._longest * np.abs(queries.vectors).sum(axis=1).max()
        dtype = np.float64 if score_bound < 1 << 52 else np.int64
        scores = (
            queries.vectors.astype(dtype) @ candidates.vectors.T.astype(dtype)
        ).astype(np.int64)
        query, row = np.nonzero(
            scores >= results.needed(query_indices).min(axis=1, keepdims=True)
        )
        eligible = (queries.labels[query] == candidates.labels[row]) == same_label
        eligible &= queries.ids[query] != candidates.ids[row]
        if eligible.any():
            results.offer(
                query_indices[query][eligible],
                scores[query, row][eligible],
                candidates.ids[row][eligible],
            )


def cells_by_bound(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Yield every ``(bound, cell)`` by descending bound, using the multi-sequence algorithm.

    A cell's bound is the sum of its two codewords' bounds. Both codeword lists are sorted, so a
    cell is pushed onto the heap only after its predecessor has been popped.
    """
    rows = np.argsort(-first)
    columns = np.argsort(-second)
    row_costs = (-first[rows]).tolist()
    column_costs = (-second[columns]).tolist()
    row_offsets, columns, last_column = (
        (rows * len(columns)).tolist(),
        columns.tolist(),
        len(columns) - 1,
    )
    heap = [(row_costs[0] + column_costs[0], 0, 0)]
    while heap:
        cost, row, column = heapq.heappop(heap)
        yield -cost, row_offsets[row] + columns[column]
        if column < last_column:
            heapq.heappush(
                heap, (row_costs[row] + column_costs[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(row_costs):
            heapq.heappush(heap, (row_costs[row + 1] + column_costs[0], row + 1, 0))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.float64), 2, axis=1)


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((words**2).sum(axis=1) - 2 * points @ words.T).argmin(axis=1)


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return k-means centroids, using farthest-first initialisation to keep cluster radii small."""
    seed_indices = []
    distances = np.full(len(points), np.inf)
    for _ in range(n_clusters):
        seed_indices.append(distances.argmax())
        distances = np.minimum(
            distances, ((points - points[seed_indices[-1]]) ** 2).sum(axis=1)
        )
    centroids = points[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest(points, centroids)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids
