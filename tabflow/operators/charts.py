"""Compute flow chart data for each slice: node values, levels, colours, order and captions."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.counts import percent_of
from tabflow.functions.display import (
    FALLBACK_LINK_COLOUR,
    FALLBACK_NODE_COLOUR,
    FALLBACK_PATH_COLOUR,
    PATH_SEPARATOR,
    ROOT_COLOUR,
    link_tooltip,
    node_caption,
    node_tooltip,
    short_number,
)
from tabflow.operators.flows import GRAPH_KEYS, rank_colours
from tabflow.operators.groups import (
    get_max_group_size,
    number_rows,
    split_by_group_size,
)
from tabflow.operators.joins import join_lookup
from tabflow.operators.slice_graphs import DistributedSlices, PackedSlices
from tabflow.operators.slices import (
    FACETS,
    NODE_KEYS,
    SLICE_KEYS,
    Selection,
    find_missing_entries,
    present,
    build_slice_nodes,
    sum_slice_edges,
)
from tabflow.operators.stacking import union_all
from tabflow.operators.traversal import traverse_ancestors
from tabflow.runtime import materialise, materialise_lookup, run_concurrently
from tabflow.settings import MAX_PACKED_EDGES


def build_ancestor_paths(links: DataFrame) -> DataFrame:
    """Return each label's ancestor ``path``, ``top_label`` and ``depth`` in the unfiltered chart.

    A label's parent is the source of its last incoming link. Paths exclude the root.
    """
    endpoints = links.selectExpr(
        *GRAPH_KEYS,
        "source",
        "stack(2, target, link_idx, source, NULL) AS (label, link_idx)",
    )
    parents = (
        endpoints.filter("label != root")
        .groupBy(*GRAPH_KEYS, "label")
        .agg(F.max_by("source", "link_idx").alias("parent"))
        .selectExpr(
            *GRAPH_KEYS,
            "label",
            "nullif(parent, root) AS parent",
            "struct(label) AS step",
        )
    )
    return traverse_ancestors(parents, GRAPH_KEYS).select(
        *GRAPH_KEYS,
        "label",
        F.array_join("trail.label", PATH_SEPARATOR).alias("path"),
        F.expr("trail[0].label AS top_label"),
        F.size("trail").alias("depth"),
    )


class Charts:
    """Chart data derived from a links table, for one ``selection`` or for every slice.

    Results represent "all provinces" and "all years" as null. The node columns are documented in
    :mod:`tabflow.operators.slice_graphs`.
    """

    def __init__(self, links: DataFrame, selection: Selection | None = None):
        self._links = links
        self._selection = selection

    def node_values(self) -> DataFrame:
        """Return each node's flows, value, first parent and percentage of that parent's value."""
        flow_cols = ("inflow", "outflow", "value")
        return present(
            self._nodes(*flow_cols, "first_parent", "parent_value"),
            "label",
            *flow_cols,
            F.col("first_parent").alias("parent"),
            percent_of(F.col("value"), F.col("parent_value")).alias("share_pct"),
        )

    def node_tree(self) -> DataFrame:
        """Return each node's distance from the root (null if unreachable), parents and children."""
        columns = ("level", "first_parent", "last_parent", "children")
        return present(self._nodes(*columns), "label", *columns)

    def node_colours(self) -> DataFrame:
        """Return each node's ``branch`` (its top-level ancestor category) and colour."""
        return present(
            self._coloured_nodes(self._nodes("branch")), "label", "branch", "colour"
        )

    def node_order(self) -> DataFrame:
        """Return the nodes with a positive value and their display ``position``."""
        columns = ("level", "value", "position")
        return present(self._nodes(*columns).filter("value > 0"), "label", *columns)

    def drawn_nodes(self) -> DataFrame:
        """Return the position, colour, caption and tooltip of each node with a positive value."""
        nodes = self._nodes("value", "parent_value", "branch", "position").filter(
            "value > 0"
        )
        display_cols = [F.col(name) for name in ("label", "value", "parent_value")]
        return present(
            self._coloured_nodes(nodes),
            "label",
            "value",
            "position",
            "colour",
            node_caption(*display_cols).alias("caption"),
            node_tooltip(*display_cols).alias("tooltip"),
        )

    def drawn_links(self) -> DataFrame:
        """Return the visible edges with their branch colour, abbreviated value and tooltip."""
        edges = union_all(part.live_edges() for part in self._parts).withColumn(
            "branch", F.expr("IF(source = root, target, branch)")
        )
        source, target, value = map(F.col, ("source", "target", "value"))
        return present(
            self._coloured(edges, "branch", F.lit(FALLBACK_LINK_COLOUR)),
            source,
            target,
            value,
            "colour",
            short_number(value).alias("value_text"),
            link_tooltip(source, target, value).alias("tooltip"),
        )

    def leaks(self) -> DataFrame:
        """Return the internal nodes whose inflow and outflow differ.

        Charts use the outflow as such a node's value, so the difference appears in no caption.
        """
        nodes = self._nodes("inflow", "outflow").filter("inflow != outflow")
        imbalance = F.expr("inflow - outflow")
        imbalance_pct = percent_of(imbalance, F.col("inflow")).alias("stopped_pct")
        return present(
            nodes,
            "label",
            "inflow",
            "outflow",
            imbalance.alias("stopped"),
            imbalance_pct,
        )

    def zero_flows(self) -> DataFrame:
        """Return the path and colour of the chart nodes that are missing or 0 in each slice."""

        def build_chart_entries() -> DataFrame:
            paths = build_ancestor_paths(self._pairs)
            path_text_sql = f"IF(depth = 1, path || '{PATH_SEPARATOR}', '') || path || ' (0)' AS path_text"
            entries = self._coloured(paths, "top_label", F.lit(FALLBACK_PATH_COLOUR))
            entries = entries.selectExpr(*GRAPH_KEYS, "label", path_text_sql, "colour")
            sort_cols = ["path_text", "label"]
            max_nodes = 2 * self._most_edges
            return materialise(
                number_rows(entries, GRAPH_KEYS, sort_cols, "rank", at_most=max_nodes)
            )

        def flag_nonzero_nodes() -> DataFrame:
            nodes = build_slice_nodes(sum_slice_edges(self._links, self._selection))
            return materialise(nodes.selectExpr(*NODE_KEYS, "value != 0 AS present"))

        entries, nodes = run_concurrently(
            self._links.sparkSession, build_chart_entries, flag_nonzero_nodes
        )
        return present(
            find_missing_entries(entries, nodes),
            "label",
            "path_text",
            "colour",
            "position",
        )

    def documents(self) -> DataFrame:
        """Return one row per slice with the ``nodes``, ``links`` and ``colours`` to render it."""
        contents = union_all(part.contents() for part in self._parts)
        colours = self._palette.groupBy(*GRAPH_KEYS).agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(label, colour)))) AS colours"
            )
        )
        documents = join_lookup(contents, colours, GRAPH_KEYS, FACETS, "left")
        return present(
            documents, "nodes", "links", F.expr("coalesce(colours, map()) AS colours")
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        """The aggregated edges of each unfiltered chart, with their highest ``link_idx``."""
        return materialise(
            self._links.groupBy(*GRAPH_KEYS, "source", "target").agg(
                F.sum("value").alias("value"), F.max("link_idx").alias("link_idx")
            )
        )

    @cached_property
    def _most_edges(self) -> int:
        """The edge count of the largest chart, an upper bound for any slice."""
        return get_max_group_size(self._pairs, GRAPH_KEYS)

    @cached_property
    def _parts(self) -> list[PackedSlices | DistributedSlices]:
        """The slices, split by whether they are small enough to pack into a single row."""
        edges = sum_slice_edges(self._links, self._selection)
        limit = MAX_PACKED_EDGES.get(edges.sparkSession)
        if self._most_edges <= limit:
            return [PackedSlices(edges)]
        small_df, large_df = split_by_group_size(materialise(edges), SLICE_KEYS, limit)
        return (
            [PackedSlices(small_df)]
            if large_df is None
            else [PackedSlices(small_df), DistributedSlices(large_df)]
        )

    @cached_property
    def _palette(self) -> DataFrame:
        """One colour per top-level category, ranked over the full chart regardless of selection."""
        root_edges = self._pairs.filter("source = root")
        totals = root_edges.selectExpr(
            *GRAPH_KEYS, "target AS label", "value AS total_value"
        )
        return materialise_lookup(rank_colours(totals, at_most=self._most_edges))

    def _nodes(self, *columns: str) -> DataFrame:
        return union_all(part.nodes(columns) for part in self._parts)

    def _coloured(
        self, df: DataFrame, category_col: str, fallback: Column
    ) -> DataFrame:
        colours = self._palette.selectExpr(
            *GRAPH_KEYS, f"label AS {category_col}", "colour"
        )
        joined_df = df.join(colours, [*GRAPH_KEYS, category_col], "left")
        return joined_df.withColumn("colour", F.coalesce("colour", fallback))

    def _coloured_nodes(self, nodes: DataFrame) -> DataFrame:
        fallback = F.when(F.expr("label = root"), ROOT_COLOUR).otherwise(
            FALLBACK_NODE_COLOUR
        )
        return self._coloured(nodes, "branch", fallback)
