"""Prune candidate pairs in oversized regions of a Jaccard join, before fetching their text.

Pages built from one template overlap enough that thousands land in the same region, yet few pairs
match and no pivot is close enough to separate them. However, the prefix filter that produced the
region (see :mod:`.neighbourhoods`) can be applied recursively. Two matching documents must share a
shingle of a *second* founder early on, because every skipped shingle reduces their maximum overlap.
A region can therefore be split into one subregion per second founder, each of those into one per
third founder, and so on. A split is applied wherever it prunes enough pairs, and documents in
singleton regions are dropped. No matching pair is lost.

A member's ``rest`` column lists its shared shingles in order, run-length encoded as ``founder`` and
``count``. It starts at the last matched founder and ends with a sentinel entry of count 0.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import (
    to_list_array,
    combine,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from tabflow.llm.tasks import Columns, map_groups
from tabflow.llm.voronoi import MAX_PAIR_SHARE
from tabflow.operators.joins import join_lookup
from tabflow.operators.stacking import union_all
from tabflow.runtime import materialise_as_table, materialise_table_with_metrics

REMAINING_FOUNDERS_TYPE = "array<struct<founder: long, count: long>>"

# Approximate limit on the total number of ``rest`` entries that a task processes at once.
MAX_ENTRIES = 1_000_000
# Up to this depth, a task accepts any split that adds no pairs, as the next split may prune them.
_HOPEFUL_STEPS = 8

_MEMBER_COLUMNS = ["region", "doc_key", "n_shingles", "typicality", "most_shared"]


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether two sets with this ``overlap`` meet the threshold. Takes arrays or columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def refine_regions(members: DataFrame, threshold: Fraction, crowd: int) -> DataFrame:
    """Split regions with more than ``crowd`` members and drop the ``rest`` column.

    A region that fits in one task is fully refined there. Larger ones are first split by Spark.
    """
    results = []
    schema = members.select(*_MEMBER_COLUMNS).schema.toDDL()
    while True:
        region_stats = members.groupBy("region").agg(
            F.count("*").alias("n_members"),
            F.min("n_shingles").alias("smallest"),
            (F.sum(F.size("rest")) <= MAX_ENTRIES).alias("fits"),
        )
        oversized, (n_local, n_distributed) = materialise_table_with_metrics(
            region_stats.filter(F.col("n_members") > crowd),
            "count_if(fits)",
            "count_if(NOT fits)",
        )
        if not n_local + n_distributed:
            return union_all([*results, members.select(*_MEMBER_COLUMNS)])
        flagged = join_lookup(members, oversized, ["region"], ["doc_key"], "left")
        results.append(flagged.filter("fits IS NULL").select(*_MEMBER_COLUMNS))
        if n_local:
            local_members = flagged.filter("fits").select(*members.columns)
            refine = partial(_refine_locally, threshold)
            refined = map_groups(local_members, "region", refine, schema, together=True)
            results.append(materialise_as_table(refined))
        if not n_distributed:
            return union_all(results)
        unsplit, members = _split_regions(
            flagged.filter("NOT fits").drop("fits"), threshold
        )
        results.append(unsplit.select(*_MEMBER_COLUMNS))
        crowd = 1


def _split_regions(
    members: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Split regions where that prunes enough pairs. Return the unsplit and subregion members."""

    def assign_subregions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = _SplitStep(batch, batch["smallest"].to_numpy(), threshold)
            yield from step.members(np.arange(len(step.rows)))

    members = members.withColumn("parent", F.col("region"))
    subregions = materialise_as_table(
        members.mapInArrow(assign_subregions, members.schema.toNullable())
    )
    shares = subregions.groupBy("parent", "region").agg(
        F.expr("count(*) / max(n_members) AS share")
    )
    splittable = shares.groupBy("parent").agg(
        F.expr("sum(share * share) AS pair_share")
    )
    splittable = materialise_as_table(
        splittable.filter(F.col("pair_share") <= MAX_PAIR_SHARE)
    )
    unsplit = join_lookup(members, splittable, ["parent"], ["doc_key"], "left_anti")
    subregions = join_lookup(
        subregions, splittable, ["parent"], ["doc_key"], "left_semi"
    )
    return unsplit, subregions.select(*_MEMBER_COLUMNS, "rest")


def _refine_locally(threshold: Fraction, members: pa.RecordBatch) -> Columns:
    refined = pa.Table.from_batches(
        list(_split_recursively(members, threshold, depth=0))
    )
    return {name: refined[name] for name in _MEMBER_COLUMNS}


def _split_recursively(
    members: pa.RecordBatch, threshold: Fraction, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the members of the leaf regions. ``members`` must be sorted by region."""
    offsets = run_offsets(members["region"].to_numpy())
    sizes = np.diff(offsets)
    region_indices = offsets_to_parent_indices(offsets)
    smallest = np.minimum.reduceat(members["n_shingles"].to_numpy(), offsets[:-1])
    step = _SplitStep(members, smallest[region_indices], threshold)

    subregion_sizes = np.diff(run_offsets(step.regions))
    n_candidates = np.repeat(subregion_sizes - 1, subregion_sizes)
    n_pairs = np.bincount(region_indices[step.rows], n_candidates, len(sizes))
    allowed_share = 1 if depth < _HOPEFUL_STEPS else MAX_PAIR_SHARE
    should_split = (n_pairs <= allowed_share * sizes * (sizes - 1))[region_indices]
    yield pa.record_batch(
        {name: members[name].filter(~should_split) for name in _MEMBER_COLUMNS}
    )
    for subregions in step.members(
        np.flatnonzero(should_split[step.rows] & (n_candidates > 0))
    ):
        yield from _split_recursively(subregions, threshold, depth + 1)


class _SplitStep:
    """Assigns each member to one subregion per next founder at which it could still match.

    ``rows`` and ``regions`` hold each assignment's member index and new region, sorted by region.
    ``smallest`` is the size of the smallest set that each member could be compared with.
    """

    def __init__(
        self, members: pa.RecordBatch, smallest: np.ndarray, threshold: Fraction
    ):
        entries = members["rest"].flatten()
        founders, counts = (
            entries.field(name).to_numpy() for name in ("founder", "count")
        )
        offsets = counts_to_offsets(members["rest"].value_lengths().to_numpy())
        rows = offsets_to_parent_indices(offsets)
        # All shingles of a matched founder are assumed shared, so skipping them loses no overlap.
        is_remaining = (founders != founders[offsets[rows]]) | (counts == 0)
        rows = rows[is_remaining]
        founders = founders[is_remaining]
        prefix_sums = counts_to_offsets(counts[is_remaining])
        offsets = run_offsets(rows)

        max_overlap = members["most_shared"].to_numpy()[rows] - (
            prefix_sums[:-1] - prefix_sums[offsets[rows]]
        )
        sizes = members["n_shingles"].to_numpy()[rows], np.maximum(
            smallest[rows], max_overlap
        )
        positions = np.flatnonzero(
            meets_jaccard_threshold(max_overlap, *sizes, threshold)
        )
        parents = members["region"].to_numpy()[rows[positions]]
        regions = combine(
            parents.view(np.uint64), founders[positions].view(np.uint64)
        ).view(np.int64)
        order = np.argsort(regions, kind="stable")
        order = order[run_offsets(regions[order], rows[positions[order]])[:-1]]

        self._members = members
        self._entries = entries.filter(is_remaining)
        self._places = positions[order]
        self.regions, self.rows = regions[order], rows[self._places]
        self._shared, self._lengths = (
            max_overlap[self._places],
            offsets[self.rows + 1] - self._places,
        )

    def members(self, indices: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield member rows for the assignments at ``indices``, in batches of complete regions."""
        region_offsets = run_offsets(self.regions[indices])
        batch_ids = (
            counts_to_offsets(self._lengths[indices])[region_offsets[:-1]]
            // MAX_ENTRIES
        )
        for start, end in pairwise(region_offsets[run_offsets(batch_ids)]):
            selected = indices[start:end]
            lengths = self._lengths[indices[start:end]]
            entries = self._entries.take(concat_ranges(self._places[selected], lengths))
            updated = {
                "region": self.regions[selected],
                "most_shared": self._shared[selected],
                "rest": to_list_array(entries, counts_to_offsets(lengths)),
            }
            unchanged = self._members.drop_columns(list(updated)).take(
                self.rows[selected]
            )
            columns = dict(zip(unchanged.column_names, unchanged.columns)) | updated
            yield pa.record_batch(columns).select(self._members.column_names)
