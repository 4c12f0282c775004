"""Compute node attributes for each slice's graph, using a strategy suited to the slice's size.

Charts are not trees. A node can have several parents, links can form cycles, and missing links can
make nodes unreachable from the root, so no maximum depth is assumed. Both classes provide the same
columns:

* ``inflow``, ``outflow`` and ``value``, ``first_parent``, ``last_parent`` and ``children``, as in
  :func:`tabflow.operators.slices.build_slice_nodes`, and the first parent's ``parent_value``;
* ``level``: the shortest path length from the root, or null if the node is unreachable;
* ``branch``: the last of the root's children, in edge order, from which the node can be reached
  without passing through the root;
* ``position``: a live node's index, ordered by level, last parent's position and descending value.
  Siblings whose parent is not on the level above sort first in their level, grouped by their
  smallest label. Nodes without a level sort last.

A node is *live* if its value is positive. An edge is live if both its endpoints are.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.evaluation import evaluate_once, let
from tabflow.operators.groups import number_rows
from tabflow.operators.slices import NODE_KEYS, SLICE_KEYS, build_slice_nodes
from tabflow.operators.traversal import rank_by_ancestry, propagate_minimum
from tabflow.runtime import materialise

_EDGE_FIELDS = ("first_link", "source", "target", "value")


class PackedSlices:
    """Slices of bounded size, each packed into one row and traversed with array functions.

    Slices are numerous and nearly all are tiny, so this saves a shuffle per level.
    """

    def __init__(self, edges: DataFrame):
        edge_array = F.sort_array(F.collect_list(F.struct(*_EDGE_FIELDS))).alias(
            "edges"
        )
        # Repartition first, as map-side aggregation would not reduce the shuffle size.
        slices = edges.repartition(*SLICE_KEYS).groupBy(*SLICE_KEYS).agg(edge_array)
        slices = slices.select("*", evaluate_once(labels=F.expr(_LABELS)))
        self._slices = slices.select("*", evaluate_once(nodes=F.expr(_NODES)))

    def nodes(self, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` for each slice and node, running only the required traversals."""
        array_exprs = (
            f"{_DERIVED_COLUMNS.get(name, f'nodes.{name}')} AS {name}"
            for name in columns
        )
        return self._slices.selectExpr(*SLICE_KEYS, "nodes.label", *array_exprs).select(
            *SLICE_KEYS, F.inline(F.arrays_zip("label", *columns))
        )

    def live_edges(self) -> DataFrame:
        """Return one row per slice and live edge, with the ``branch`` of its source."""
        edge_sql = "struct(e.source, e.target, e.value, branches[e.source] AS branch)"
        branch_map_sql = f"map_from_arrays(labels, {_BRANCHES})"
        live_edges_sql = let(
            "branches", branch_map_sql, f"transform({_LIVE_EDGES}, e -> {edge_sql})"
        )
        return self._slices.selectExpr(*SLICE_KEYS, f"inline({live_edges_sql})")

    def contents(self) -> DataFrame:
        """Return one row per slice: live ``nodes`` by label and live ``links`` in edge order."""
        links_sql = (
            f"transform({_LIVE_EDGES}, e -> struct(e.source, e.target, e.value))"
        )
        return self._slices.selectExpr(
            *SLICE_KEYS, f"{_LIVE_LABELS} AS nodes", f"{links_sql} AS links"
        )


def _sum_flow_sql(edges_sql: str) -> str:
    return f"aggregate({edges_sql}, bigint(NULL), (flow, e) -> coalesce(flow, 0) + e.value)"


def _propagate_down_sql(initial_sql: str, update_sql: str) -> str:
    """Build SQL that propagates a per-node integer from parents to children until convergence.

    ``initial_sql`` gives the initial value of node ``n``. ``update_sql`` computes its next value
    from its current value (``own``) and those of all nodes (``walk.known``). Each iteration visits
    every edge once.
    """
    initial_state_sql = f"struct(transform(nodes, n -> int({initial_sql})) AS known, false AS is_settled)"
    next_state_sql = let(
        "next",
        f"zip_with(nodes, walk.known, (n, own) -> {update_sql})",
        "struct(next AS known, next = walk.known AS is_settled)",
    )
    merge_sql = f"(walk, unused) -> IF(walk.is_settled, walk, {next_state_sql})"
    return f"aggregate(labels, {initial_state_sql}, {merge_sql}).known"


_LABELS = "sort_array(array_union(edges.source, edges.target))"

# A slice's nodes in label order, with attributes derived from their incident edges. A node's
# `parents` are indices into this array, one per incoming edge.
_NODES = f"""transform(
    transform(
        labels,
        label -> struct(
            label AS label,
            transform(
                filter(edges, e -> e.target = label),
                e -> struct(int(array_position(labels, e.source)) - 1 AS parent, e.value)
            ) AS incoming,
            {_sum_flow_sql("filter(edges, e -> e.source = label)")} AS outflow)),
    n -> struct(
        n.label AS label,
        {_sum_flow_sql("n.incoming")} AS inflow,
        n.outflow AS outflow,
        coalesce(n.outflow, {_sum_flow_sql("n.incoming")}) AS value,
        n.incoming.parent AS parents))"""

_LIVE_LABELS = "filter(nodes, n -> n.value > 0).label"
_LIVE_EDGES = let(
    "dead",
    "filter(nodes, n -> n.value <= 0).label",
    "filter(edges, e -> NOT array_contains(dead, e.source) AND NOT array_contains(dead, e.target))",
)

_LAST_PARENT = "labels[try_element_at(n.parents, -1)]"
_PARENT_VALUES = "transform(n.parents, parent -> walk.known[parent])"

# For each node, the highest position among the root's children that can reach it. Positions do not
# propagate through the root.
_LAST_BRANCH_POSITION = _propagate_down_sql(
    "IF(n.label = root, 0, array_position(tops, n.label))",
    f"IF(n.label = root, 0, greatest(own, array_max({_PARENT_VALUES})))",
)
_BRANCHES = let(
    "tops",
    "filter(edges, e -> e.source = root).target",
    f"transform({_LAST_BRANCH_POSITION}, place -> get(tops, place - 1))",
)

_LEVELS = _propagate_down_sql(
    "IF(n.label = root, 0, NULL)", f"least(own, array_min({_PARENT_VALUES}) + 1)"
)

# Nodes grouped by level, with unreachable nodes last. Parents only affect ordering from level 2.
_NODES_BY_LEVEL = let(
    "everyone",
    f"""zip_with(nodes, {_LEVELS}, (n, level) -> struct(
        n.label, n.value, level AS level, IF(level > 1, {_LAST_PARENT}, NULL) AS parent))""",
    """transform(
        array_sort(array_distinct(everyone.level)),
        level -> filter(everyone, n -> n.level <=> level))""",
)

# A parent already has a position only if it is on the level directly above. Sorting by that
# position keeps siblings adjacent without a sibling lookup.
_DRAWING_ORDER = f"""aggregate(
    {_NODES_BY_LEVEL},
    CAST(array() AS ARRAY<STRING>),
    (placed, peers) -> concat(placed, sort_array(transform(peers, n -> struct(
        array_position(placed, n.parent) AS parent_place,
        IF(NOT array_contains(placed, n.parent),
            filter(peers, peer -> peer.parent = n.parent)[0].label, NULL) AS first_sibling,
        -n.value AS smallness,
        n.label AS label))).label))"""

# Columns that depend on the whole slice, each computed as an array in node order.
_DERIVED_COLUMNS = {
    "level": _LEVELS,
    "branch": _BRANCHES,
    "first_parent": "transform(nodes, n -> labels[get(n.parents, 0)])",
    "last_parent": f"transform(nodes, n -> {_LAST_PARENT})",
    "parent_value": "transform(nodes, n -> nodes[get(n.parents, 0)].value)",
    "children": "transform(labels, own -> sort_array(filter(edges, e -> e.source = own).target))",
    "position": let(
        "drawn",
        f"array_intersect({_DRAWING_ORDER}, {_LIVE_LABELS})",
        "transform(nodes, n -> IF(n.value > 0, int(array_position(drawn, n.label)) - 1, NULL))",
    ),
}


class DistributedSlices:
    """Slices of any size, processed with joins and aggregations keyed by node."""

    def __init__(self, edges: DataFrame):
        self._edges = materialise(edges.select(*SLICE_KEYS, *_EDGE_FIELDS))

    def nodes(self, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` for each slice and node, running only the required steps."""
        nodes = build_slice_nodes(self._edges) if "children" in columns else self._nodes
        if {"level", "branch", "position"} & set(columns):
            nodes = nodes.join(self._reached, NODE_KEYS, "left")
        if "position" in columns:
            nodes = nodes.join(self._positions(), NODE_KEYS, "left")
        if "parent_value" in columns:
            parents = self._nodes.selectExpr(
                *SLICE_KEYS, "label AS first_parent", "value AS parent_value"
            )
            nodes = nodes.join(parents, [*SLICE_KEYS, "first_parent"], "left")
        return nodes.select(*NODE_KEYS, *columns)

    def live_edges(self) -> DataFrame:
        """Return one row per slice and live edge, with the ``branch`` of its source."""
        sources = self._reached.selectExpr(*SLICE_KEYS, "label AS source", "branch")
        return (
            self._live_edges()
            .join(sources, [*SLICE_KEYS, "source"], "left")
            .drop("first_link")
        )

    def contents(self) -> DataFrame:
        """Return one row per slice: live ``nodes`` by label and live ``links`` in edge order."""
        labels_sql = "sort_array(collect_list(label) FILTER (WHERE value > 0)) AS nodes"
        edge_sql = "struct(first_link, struct(source, target, value) AS link)"
        nodes = self._nodes.groupBy(*SLICE_KEYS).agg(F.expr(labels_sql))
        edges = (
            self._live_edges()
            .groupBy(*SLICE_KEYS)
            .agg(F.expr(f"collect_list({edge_sql}) AS edges"))
        )
        return nodes.join(edges, SLICE_KEYS, "left").selectExpr(
            *SLICE_KEYS, "nodes", "coalesce(sort_array(edges).link, array()) AS links"
        )

    def _live_edges(self) -> DataFrame:
        edges = self._edges
        non_positive_nodes = self._nodes.filter("value <= 0")
        for endpoint in ("source", "target"):
            excluded_endpoints = non_positive_nodes.selectExpr(
                *SLICE_KEYS, f"label AS {endpoint}"
            )
            edges = edges.join(excluded_endpoints, [*SLICE_KEYS, endpoint], "left_anti")
        return edges

    @cached_property
    def _nodes(self) -> DataFrame:
        return materialise(build_slice_nodes(self._edges).drop("children"))

    @cached_property
    def _reached(self) -> DataFrame:
        """The root and all nodes reachable from it, with ``level`` and ``branch``."""
        edges_to_non_root = self._edges.filter("target != root")
        root_children = edges_to_non_root.filter("source = root").selectExpr(
            *SLICE_KEYS, "target AS label", "1 AS level", "-first_link AS earliness"
        )
        inner_edges = edges_to_non_root.filter("source NOT IN (root, target)").select(
            *SLICE_KEYS, "source", "target"
        )
        message_exprs = {"level": "level + hops", "earliness": "earliness"}
        reachable = propagate_minimum(
            inner_edges, root_children, SLICE_KEYS, message_exprs
        )
        branches = root_children.selectExpr(*SLICE_KEYS, "earliness", "label AS branch")
        roots = self._nodes.filter("label = root").selectExpr(*NODE_KEYS, "0 AS level")
        return materialise(
            reachable.join(branches, [*SLICE_KEYS, "earliness"])
            .drop("earliness")
            .unionByName(roots, allowMissingColumns=True)
        )

    def _positions(self) -> DataFrame:
        """Assign a ``position`` to each live node, ordered by level and then by ancestor path.

        A path starts at any node whose parent is not on the level above. Of two paths to the same
        level, the one that starts deeper sorts first.
        """
        parents = self._reached.selectExpr(
            *SLICE_KEYS, "label AS last_parent", "level AS parent_level"
        )
        node_levels = materialise(
            self._nodes.join(self._reached, NODE_KEYS, "left")
            .join(parents, [*SLICE_KEYS, "last_parent"], "left")
            .selectExpr(
                *NODE_KEYS,
                "value",
                "last_parent",
                "level",
                "coalesce(level > 1 AND level = parent_level + 1, false) AS follows",
            )
        )
        sibling_keys = [*SLICE_KEYS, "level", "last_parent"]
        detached_groups = node_levels.filter("level > 1 AND NOT follows").groupBy(
            *sibling_keys
        )
        nodes = node_levels.join(
            detached_groups.agg(F.min("label").alias("first_sibling")),
            sibling_keys,
            "left",
        )
        nodes = nodes.selectExpr(
            *NODE_KEYS,
            "value",
            "level",
            "first_sibling",
            "IF(follows, last_parent, NULL) AS parent",
        )
        order_cols = ["first_sibling", F.desc("value"), "label"]
        ranked = rank_by_ancestry(
            nodes, SLICE_KEYS, F.asc_nulls_last("level"), order_cols
        )
        live_nodes = number_rows(
            ranked.filter("value > 0"), SLICE_KEYS, ["rank"], "position"
        )
        return live_nodes.select(*NODE_KEYS, "position")
