"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is predicted as eight binary decisions. Each of the 255 possible bit prefixes has its own
context tree, which branches on the preceding bytes, most recent first. Every node holds a
Krichevsky-Trofimov (KT) estimate, and the weighted probability of its training bits is::

    weighted(node) = (KT(node) + product of weighted(child)) / 2        KT(node) at maximum depth

The probability of a bit is then the exact Bayesian mixture over all prunings of the tree: along its
context path, each node's estimate is weighted by the posterior probability that the tree stops there.

An event packs a byte and its context into one integer: from the most significant end, the byte, the
byte before it, and so on. Node ids use the same layout, with a sentinel 1 and the bit prefix in
place of the byte, so that ``node >> 8`` is the parent's id.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import counts_to_offsets, concat_ranges, run_offsets, sums
from tabflow.llm.tasks import Columns, map_groups
from tabflow.llm.words import TokenizedTexts, sliding_uint64_view, concat_text_bytes

# The trees are partitioned across tasks at this depth. Above it they have at most 255 * 257 nodes.
BRANCH_DEPTH = 2
MAX_DEPTH = 6
# A branch with more events is split again. Each split adds at most 255 nodes to the trunk.
MAX_BRANCH_EVENTS = 1 << 18
_SPLITS_PER_DEPTH = 1024

_NODE_SUM_COLUMNS = ("node", "zeros", "ones", "log_children")

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text marker.
_START, _END = b"\xfe", b"\xff"


def byte_events(words: TokenizedTexts, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the events and offsets for each text's space-joined words and end-of-text marker."""
    data, offsets = concat_text_bytes(words.joined(), _START * depth, _END)
    is_event = np.ones(len(data), bool)
    is_event[concat_ranges(offsets[1:] - depth, np.full(len(words.counts), depth))] = (
        False
    )
    events = (sliding_uint64_view(data) & np.uint64((1 << 8 * (depth + 1)) - 1))[
        is_event
    ]
    return pa.array(events.view(np.int64)), counts_to_offsets(np.diff(offsets) - depth)


def add_ctw_log_probs(
    counts: DataFrame, depth: int, max_events: int = MAX_BRANCH_EVENTS
) -> DataFrame:
    """Add ``log10_p``, each byte's log probability given its context, to materialised event counts.

    Events that share their most recent context bytes form a branch, which contains all their deeper
    nodes, so events are partitioned by branch. The first pass aggregates the branches into the trunk
    above them, and the second mixes branch and trunk. ``max_events`` does not affect the result.
    """
    events = assign_branches(counts, depth, max_events)
    trunk = _build_trunk_levels(events, depth)

    def predict(batch: pa.RecordBatch) -> Columns:
        log10_p = np.zeros(len(batch))
        for rows, prefix_length in _slice_by_prefix_length(batch):
            for leaves, bits, levels in _build_branch_levels(
                batch[rows], depth, prefix_length
            ):
                prob = 0.0
                for height, level in enumerate(levels + trunk[-prefix_length:]):
                    prob = level.mix(leaves >> 8 * height, bits, prob)
                log10_p[rows] += np.log10(prob)
        return {
            **{name: batch[name] for name in batch.column_names},
            "log10_p": log10_p,
        }

    schema = "event long, n_all long, n_train long, log10_p double"
    return map_groups(events, "branch", predict, schema, _by_size, together=True)


def assign_branches(counts: DataFrame, depth: int, max_events: int) -> DataFrame:
    """Add the partition key ``branch``: a sentinel 1 followed by a prefix of the event's context.

    The prefix starts at two bytes. At each depth, up to 1,024 of the largest branches that exceed
    ``max_events`` are split on one more byte. This bounds the size of the trunk. A branch that
    remains oversized holds under a thousandth of the events, or a single full context.
    """
    context = F.col("event").bitwiseAND(256**depth - 1) + 256**depth
    events = counts.withColumn(
        "branch", F.shiftright(context, 8 * (depth - BRANCH_DEPTH))
    )
    for prefix_length in range(BRANCH_DEPTH, depth):
        sizes = (
            events.filter(f"branch >= {256**prefix_length}").groupBy("branch").count()
        )
        largest = sizes.filter(f"count > {max_events}").orderBy(
            F.desc("count"), "branch"
        )
        skewed_branches = [row.branch for row in largest.take(_SPLITS_PER_DEPTH)]
        if not skewed_branches:
            break
        child_branch = F.shiftright(context, 8 * (depth - prefix_length - 1))
        branch = F.when(F.col("branch").isin(skewed_branches), child_branch).otherwise(
            F.col("branch")
        )
        events = events.withColumn("branch", branch)
    return events


def _slice_by_prefix_length(batch: pa.RecordBatch) -> Iterator[tuple[slice, int]]:
    """Yield a row slice for each prefix length. The batch must be sorted by branch."""
    bounds = np.searchsorted(
        batch["branch"].to_numpy(), 256 ** np.arange(MAX_DEPTH + 2)
    )
    return (
        (slice(a, b), length) for length, (a, b) in enumerate(pairwise(bounds)) if a < b
    )


def _by_size(events: DataFrame, branch: str) -> DataFrame:
    """Range-partition by branch to balance events across tasks, as branch sizes are highly skewed."""
    return events.repartitionByRange(branch)


class _TreeLevel:
    """The sorted nodes at one depth and their training bit counts. Log probabilities use base e."""

    def __init__(self, nodes, zeros, ones, log_children=None):
        self.nodes = nodes
        self.zeros = zeros
        self.ones = ones
        log_kt = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
        log_kt -= _log_gamma(zeros + ones + 1.0) + math.log(math.pi)
        if log_children is None:
            self.log_weighted = log_kt
            self.stop = np.ones(len(nodes))
        else:
            log_total = np.logaddexp(log_kt, log_children)
            self.log_weighted = log_total - math.log(2)
            self.stop = np.exp(log_kt - log_total)

    def sums_by_parent(self) -> list[np.ndarray]:
        offsets = run_offsets(self.nodes >> 8)
        totals = (
            sums(values, offsets)
            for values in (self.zeros, self.ones, self.log_weighted)
        )
        return [self.nodes[offsets[:-1]] >> 8, *totals]

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Mix each bit's KT estimate at its node with its probability one level deeper."""
        indices = np.searchsorted(self.nodes, nodes)
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        stop_prob = self.stop[indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return stop_prob * estimate + (1 - stop_prob) * child_prob


def _build_branch_levels(
    batch: pa.RecordBatch, depth: int, prefix_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """Yield the events' leaves, bits and bottom-up tree levels for each of the eight bit positions."""
    events = batch["event"].to_numpy()
    n_train = batch["n_train"].to_numpy()
    byte, context = np.divmod(events, 1 << 8 * depth)
    for remaining_bits in range(8, 0, -1):
        leaves = ((byte | 256) >> remaining_bits) << 8 * depth | context
        bits = (byte >> remaining_bits - 1) & 1
        nodes, node_indices = np.unique(leaves, return_inverse=True)
        zeros, ones = (
            np.bincount(node_indices, n_train * (bits == bit)) for bit in (0, 1)
        )
        levels = [_TreeLevel(nodes, zeros, ones)]
        for _ in range(depth - prefix_length):
            levels.append(_TreeLevel(*levels[-1].sums_by_parent()))
        yield leaves, bits, levels


def _build_trunk_levels(events: DataFrame, depth: int) -> list[_TreeLevel]:
    """Build the tree levels above the branches, ordered from just above the leaves to the roots."""

    def aggregate_branches(batch: pa.RecordBatch) -> Columns:
        parts = []
        for rows, prefix_length in _slice_by_prefix_length(batch):
            for _, _, levels in _build_branch_levels(batch[rows], depth, prefix_length):
                parents = levels[-1].sums_by_parent()
                parts.append([np.full(len(parents[0]), prefix_length - 1), *parents])
        return dict(
            zip(("depth", *_NODE_SUM_COLUMNS), map(np.concatenate, zip(*parts)))
        )

    schema = "depth long, node long, zeros double, ones double, log_children double"
    partial_sums = map_groups(
        events, "branch", aggregate_branches, schema, _by_size, together=True
    )
    totals = partial_sums.groupBy("depth", "node").sum(*_NODE_SUM_COLUMNS[1:]).toArrow()
    trunk: list[_TreeLevel] = []
    for level in reversed(range(depth)):
        columns = [
            col.to_numpy()
            for col in totals.filter(pc.field("depth") == level).columns[1:]
        ]
        if trunk:
            columns = list(map(np.append, columns, trunk[-1].sums_by_parent()))
        nodes, node_indices = np.unique(columns[0], return_inverse=True)
        trunk.append(
            _TreeLevel(nodes, *(np.bincount(node_indices, col) for col in columns[1:]))
        )
    return trunk


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma using Stirling's series at ``x + 8``, where its error is below 1e-9."""
    rising_factorial = math.prod(x + step for step in range(8))
    y = x + 8
    series = (1 / 12 - (1 / 360 - 1 / (1260 * y * y)) / (y * y)) / y
    return (
        (y - 0.5) * np.log(y)
        - y
        + 0.5 * math.log(2 * math.pi)
        + series
        - np.log(rising_factorial)
    )
