"""Detect cycles of any length across multiple directed graphs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.evaluation import let
from tabflow.operators.groups import split_by_group_size
from tabflow.operators.packed_walks import assign_components_sql, reverse_postorder_sql
from tabflow.operators.stacking import union_all
from tabflow.operators.traversal import propagate_minimum
from tabflow.runtime import materialise, materialise_as_table, materialise_counted
from tabflow.settings import MAX_PACKED_EDGES

_ENDPOINT_COLUMNS = ("source", "target")


def find_cyclic_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the labels that lie on a cycle in each graph, with ``cycle_group`` and ``group_size``.

    Each group is a strongly connected component, identified by its minimum label.
    """
    edges = materialise(edges.select(*keys, *_ENDPOINT_COLUMNS).distinct())
    small_df, large_df = split_by_group_size(
        edges, keys, MAX_PACKED_EDGES.get(edges.sparkSession)
    )
    components = _find_components_packed(small_df, keys)
    return (
        components
        if large_df is None
        else components.unionByName(_find_components_distributed(large_df, keys))
    )


def _find_components_packed(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find cyclic components with Kosaraju's algorithm, for graphs known to fit in a single row.

    Traversing reversed edges from each label in :func:`reverse_postorder_sql` order assigns exactly
    the labels of its strongly connected component.
    """
    parents_sql = "filter(edges, e -> array_contains(walk.frontier, e.target)).source"
    assignments_sql = assign_components_sql(
        reverse_postorder_sql("array_distinct(edges.source)"), parents_sql
    )
    members_sql = "filter(claims.labels, (label, at) -> claims.owners[at] = owner)"
    components_sql = let(
        "claims",
        assignments_sql,
        f"transform(array_distinct(claims.owners), owner -> {members_sql})",
    )
    self_loops_sql = "filter(edges, e -> e.source = e.target).source"
    cycles_sql = let(
        "loops",
        self_loops_sql,
        f"filter({components_sql}, g -> size(g) > 1 OR arrays_overlap(g, loops))",
    )
    return (
        edges.groupBy(*keys)
        .agg(F.collect_list(F.struct(*_ENDPOINT_COLUMNS)).alias("edges"))
        .selectExpr(*keys, f"explode({cycles_sql}) AS members")
        .selectExpr(
            *keys,
            "explode(members) AS label",
            "array_min(members) AS cycle_group",
            "size(members) AS group_size",
        )
    )


def _find_components_distributed(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find cyclic components with minimum label propagation, for graphs of any size.

    Nodes in a component share the same minimum ancestor and minimum descendant. When those two
    labels are equal, the component is resolved. An edge whose endpoints differ on either label
    cannot be on a cycle and is dropped, and the next iteration runs on the remaining edges.
    """
    self_loops = edges.filter("source = target")
    assignments = [
        self_loops.selectExpr(
            *keys, "source AS label", "source AS group", "true AS loops"
        )
    ]
    edges, n_edges = _prune_dangling_edges(edges.filter("source != target"), keys)
    while n_edges:
        min_labels = materialise_as_table(_propagate_min_bidirectional(edges, keys))
        resolved_df, unresolved_df = min_labels.filter(
            "above = below"
        ), min_labels.filter("above != below")
        assignments.append(
            resolved_df.selectExpr(*keys, "label", "above AS group", "false AS loops")
        )
        sources, targets = (
            unresolved_df.withColumnRenamed("label", endpoint)
            for endpoint in _ENDPOINT_COLUMNS
        )
        edges = edges.join(sources, [*keys, "source"])
        edges = edges.join(targets, [*keys, "target", "above", "below"]).select(
            *keys, *_ENDPOINT_COLUMNS
        )
        edges, n_edges = _prune_dangling_edges(edges, keys)
    members = (
        union_all(assignments)
        .groupBy(*keys, "label")
        .agg(F.min("group").alias("cycle_group"), F.max("loops").alias("loops"))
    )
    component_sizes = members.groupBy(*keys, "cycle_group").agg(
        F.expr("int(count(*)) AS group_size")
    )
    return (
        members.join(component_sizes, [*keys, "cycle_group"])
        .filter("loops OR group_size > 1")
        .select(*keys, "label", "cycle_group", "group_size")
    )


def _prune_dangling_edges(
    edges: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Drop edges with no predecessor or no successor. This removes most of a tree-like graph."""
    nodes_with_incoming = edges.selectExpr(*keys, "target AS source")
    nodes_with_outgoing = edges.selectExpr(*keys, "source AS target")
    edges = edges.join(nodes_with_incoming, [*keys, "source"], "left_semi")
    return materialise_counted(
        edges.join(nodes_with_outgoing, [*keys, "target"], "left_semi")
    )


def _propagate_min_bidirectional(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each node's minimum ancestor (``above``) and minimum descendant (``below``) label.

    A node counts as its own ancestor and descendant.
    """
    direction_keys = [*keys, "forward"]
    bidirectional_edges = edges.selectExpr(
        *keys,
        "stack(2, true, source, target, false, target, source) AS (forward, source, target)",
    )
    initial_labels_sql = (
        "stack(2, source, source, target, least(source, target)) AS (label, smallest)"
    )
    seeds = (
        bidirectional_edges.selectExpr(*direction_keys, initial_labels_sql)
        .groupBy(*direction_keys, "label")
        .agg(F.min("smallest").alias("smallest"))
    )
    return (
        propagate_minimum(
            bidirectional_edges, seeds, direction_keys, {"smallest": "smallest"}
        )
        .groupBy(*keys, "label")
        .agg(
            F.expr("min(smallest) FILTER (WHERE forward) AS above"),
            F.expr("min(smallest) FILTER (WHERE NOT forward) AS below"),
        )
    )
