"""Exact similarity self-join of shingle sets, splitting regions by pivot until each fits in a task.

An oversized region is compared with its pivots one partition at a time, and its Voronoi cells
become the next level of regions. If pivots do not prune enough pairs, as in one large cluster of
near-duplicates, the region is hash-partitioned into tiles and each task joins a pair of tiles.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import to_list_array, counts_to_offsets
from tabflow.llm.shingles import Sets
from tabflow.llm.tasks import Columns, map_groups
from tabflow.llm.voronoi import MAX_PAIR_SHARE, N_PIVOTS, self_join_region, split_region
from tabflow.operators.joins import join_lookup
from tabflow.runtime import materialise_as_table, materialise_table_with_metrics

MEMBER_SCHEMA = (
    "region long, n_shingles long, typicality double, doc_key long, text string"
)

_DOC_COLUMNS = ["doc_key", "text"]
_MEMBER_COLUMNS = ["region", "n_shingles", "typicality", *_DOC_COLUMNS]


@dataclass(frozen=True)
class MetricJoin:
    """Finds document pairs within each region whose similarity is at least ``threshold``.

    Member rows carry the text because it is smaller than its shingles, which are compared exactly.
    With ``all_links``, every matching pair is returned. Otherwise the join returns only enough
    pairs to produce the same connected components, and skips documents already connected through
    a pivot. In a large cluster of near-duplicates, only the members that match no pivot are then
    compared with the rest.
    """

    threshold: Fraction
    width: int
    all_links: bool = False
    # Approximate document and shingle limits per region partition. A task holds at most two.
    part_docs: int = 256
    part_shingles: int = 1_000_000

    def run(self, members: DataFrame) -> DataFrame:
        """Return linked ``members`` as key pairs ``source`` < ``target``, possibly with duplicates."""
        links, tasks = [], []
        while True:
            regions = members.groupBy("region").agg(self._n_parts().alias("n_parts"))
            oversized, (n_oversized,) = materialise_table_with_metrics(
                regions.filter("n_parts > 1"), "count(*)"
            )
            small_region_members = (
                _join_regions(members, oversized, "left_anti")
                if n_oversized
                else members
            )
            tasks.append(
                small_region_members.selectExpr(
                    "region AS task", *_DOC_COLUMNS, "true AS is_active"
                )
            )
            if not n_oversized:
                break

            assigned = materialise_as_table(
                self._place(_join_regions(members, oversized))
            )
            links.append(assigned.select("doc_key", F.explode("linked").alias("other")))
            split_plan, (n_split,) = materialise_table_with_metrics(
                self._judge(assigned), "count_if(splits)"
            )
            assigned = _join_regions(assigned, split_plan)
            tasks.append(
                _assign_tile_tasks(assigned.filter("NOT splits AND size(cells) > 0"))
            )
            if not n_split:
                break
            cells = assigned.filter("splits").withColumn("cell", F.explode("cells"))
            members = cells.withColumn("region", F.xxhash64("region", "cell")).select(
                *_MEMBER_COLUMNS
            )

        tasks = reduce(DataFrame.union, tasks)
        links.append(
            map_groups(tasks, "task", self._join_task, "doc_key long, other long")
        )
        pairs = reduce(DataFrame.union, links).filter("doc_key != other")
        endpoint_exprs = (
            "least(doc_key, other) AS source",
            "greatest(doc_key, other) AS target",
        )
        return pairs.selectExpr(*endpoint_exprs)

    def _n_parts(self, condition: str = "true") -> Column:
        """Build an aggregate for the number of partitions needed by members matching ``condition``."""
        n_shingles = F.sum(F.when(F.expr(condition), F.col("n_shingles")).otherwise(0))
        n_docs = F.count_if(F.expr(condition))
        return F.ceil(
            F.greatest(n_docs / self.part_docs, n_shingles / self.part_shingles)
        )

    def _place(self, members: DataFrame) -> DataFrame:
        """Add each member's matching pivots (``linked``), Voronoi ``cells`` and ``in_core`` flag."""
        # Pick the most typical member of each hash bucket, so pivots are central but spread out.
        bucket = F.pmod(F.xxhash64("region", "doc_key"), F.lit(N_PIVOTS)).alias("lot")
        most_typical = F.max(F.struct("typicality", *_DOC_COLUMNS)).alias("best")
        partition_ids = F.expr("explode(sequence(0, n_parts - 1)) AS part")
        pivots = members.groupBy("region", "n_parts", bucket).agg(most_typical)
        pivots = pivots.select("region", "lot", "best.*", partition_ids)
        partitioned = members.withColumn("part", _hash_partition_id(F.col("n_parts")))
        task_rows = partitioned.unionByName(pivots, allowMissingColumns=True)
        task_rows = task_rows.select(
            *_MEMBER_COLUMNS, "lot", F.xxhash64("region", "part").alias("task")
        )
        schema = (
            f"{MEMBER_SCHEMA}, linked array<long>, cells array<long>, in_core boolean"
        )
        return map_groups(task_rows, "task", self._place_part, schema)

    def _place_part(self, batch: pa.RecordBatch) -> Columns:
        # Sort pivots first, in an order that is consistent across all partitions of the region.
        batch = batch.sort_by("lot")
        n_pivots = len(batch) - batch["lot"].null_count
        keys = batch["doc_key"].to_numpy()
        shingle_sets = Sets.of_texts(batch["text"], self.width)
        row_indices = np.arange(len(batch))
        split = split_region(
            shingle_sets, row_indices, row_indices[:n_pivots], self.threshold
        )
        # Core members are those linked to the largest connected component of pivots.
        pivot_roots = _find_component_roots(
            np.argwhere(split.links[:n_pivots]).T, n_pivots
        )
        is_core_pivot = pivot_roots == np.bincount(pivot_roots).argmax()

        links = split.links[n_pivots:]
        cells = split.cells[n_pivots:]
        cells[np.isin(keys[n_pivots:], keys[:n_pivots])] = False
        return {
            **{name: batch[name][n_pivots:] for name in _MEMBER_COLUMNS},
            "linked": to_list_array(
                keys[np.nonzero(links)[1]], counts_to_offsets(links.sum(axis=1))
            ),
            "cells": to_list_array(
                np.nonzero(cells)[1], counts_to_offsets(cells.sum(axis=1))
            ),
            "in_core": links[:, is_core_pivot].any(axis=1) & (not self.all_links),
        }

    def _judge(self, assigned: DataFrame) -> DataFrame:
        """Return whether each region is worth splitting (``splits``) and its fallback tile counts."""
        cell_sizes = [
            F.count_if(F.array_contains("cells", cell)) for cell in range(N_PIVOTS + 1)
        ]
        pair_share = sum(F.pow(size / F.count("*"), 2) for size in cell_sizes)
        return assigned.groupBy("region").agg(
            (pair_share <= MAX_PAIR_SHARE).alias("splits"),
            self._n_parts("NOT in_core").alias("n_loose"),
            self._n_parts("in_core").alias("n_core"),
        )

    def _join_task(self, batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by("doc_key")
        shingle_sets = Sets.of_texts(batch["text"], self.width)
        row_indices = np.arange(len(batch))
        pairs = self_join_region(
            shingle_sets, row_indices, np.asarray(batch["is_active"]), self.threshold
        )
        if not self.all_links:
            pairs = np.stack([row_indices, _find_component_roots(pairs, len(batch))])
        key_pairs = batch["doc_key"].to_numpy()[pairs[:, pairs[0] != pairs[1]]]
        return {"doc_key": key_pairs[0], "other": key_pairs[1]}


def _find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's connected component.

    Nodes are numbered from 0, and ``edges`` has shape ``(2, n_edges)``.
    """
    roots = np.arange(n_nodes)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
    return roots


def _join_regions(
    members: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_lookup(members, regions, ["region"], ["doc_key"], how)


def _hash_partition_id(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("doc_key"), n_partitions)


def _assign_tile_tasks(members: DataFrame) -> DataFrame:
    """Assign tasks that pair each non-core tile with every tile. Core tiles are numbered last."""
    n_non_core = F.col("n_loose")
    n_core = F.col("n_core")
    in_core = F.col("in_core")
    tile_id = F.when(in_core, n_non_core + _hash_partition_id(n_core)).otherwise(
        _hash_partition_id(n_non_core)
    )
    n_paired_tiles = F.when(in_core, n_non_core).otherwise(n_non_core + n_core)
    paired_tile_id = F.explode(F.sequence(F.lit(0), n_paired_tiles - 1)).alias("met")
    replicated = members.filter(n_non_core > 0).select(
        "region", *_DOC_COLUMNS, tile_id.alias("own"), paired_tile_id
    )
    task_id = F.xxhash64("region", F.least("own", "met"), F.greatest("own", "met"))
    return replicated.select(
        task_id.alias("task"), *_DOC_COLUMNS, F.expr("own <= met AS is_active")
    )
