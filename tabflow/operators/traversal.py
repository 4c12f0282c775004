"""Traverse many directed graphs in parallel, to any depth, using iterative joins.

A graph is identified by ``keys``, which must be non-null. Every step is keyed by node, so no graph
has to fit in a single task. Each iteration ends with a checkpoint, which truncates the lineage and
limits recomputation after an executor loss to one iteration.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.groups import number_rows
from tabflow.operators.joins import GroupLookup, join_groups
from tabflow.runtime import (
    materialise_as_table,
    materialise_counted,
    materialise_table_with_metrics,
)

# Nearly all charts converge within this many iterations, avoiding the cost of building shortcuts.
_PASSES_BEFORE_SHORTCUTS = 4


def propagate_minimum(
    edges: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str],
    message_exprs: Mapping[str, str],
) -> DataFrame:
    """Propagate values along edges until every node holds the minimum that can reach it.

    Args:
        edges: ``keys``, ``source`` and ``target``. Read once per iteration.
        seeds: ``keys``, ``label`` and a non-null initial value for each column in ``message_exprs``.
        message_exprs: For each value column, the SQL expression for the message sent to a node
            ``hops`` edges downstream, such as ``level + hops``.

    Returns the seeds and all nodes reachable from them. Only nodes that changed in the previous
    iteration send messages along direct edges. Graphs that have not converged after a few iterations
    also use :func:`_generate_shortcuts`, so a tree of depth n takes about log2(n) iterations, as does
    a bidirectional chain.
    """
    direct_edges = edges.selectExpr(*keys, "source", "target", "1 AS hops")
    shortcuts = chain(
        repeat(None, _PASSES_BEFORE_SHORTCUTS), _generate_shortcuts(edges, keys)
    )
    state = seeds.withColumn("changed", F.lit(True))
    n_changed = None
    while n_changed != 0:
        sources = state.withColumnRenamed("label", "source")
        messages = sources.filter("changed").join(direct_edges, [*keys, "source"])
        if (paths := next(shortcuts)) is not None:
            messages = messages.unionByName(sources.join(paths, [*keys, "source"]))
        state, n_changed = materialise_counted(
            _merge_messages(state, messages, keys, message_exprs), "changed"
        )
    return state.drop("changed")


def _merge_messages(
    state: DataFrame,
    messages: DataFrame,
    keys: Sequence[str],
    message_exprs: Mapping[str, str],
) -> DataFrame:
    value_exprs = (f"{expr} AS {name}" for name, expr in message_exprs.items())
    changed_sql = " OR ".join(
        f"NOT min({name}) <=> min(IF(held, {name}, NULL))" for name in message_exprs
    )
    return (
        state.selectExpr(*keys, "label", *message_exprs, "true AS held")
        .unionByName(
            messages.selectExpr(*keys, "target AS label", *value_exprs, "false AS held")
        )
        .groupBy(*keys, "label")
        .agg(
            *(F.min(name).alias(name) for name in message_exprs),
            F.expr(f"{changed_sql} AS changed"),
        )
    )


def _generate_shortcuts(edges: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Yield one shortcut path ending in each edge, roughly doubling the length every iteration.

    A path starts with the edge ``source`` -> ``second`` and ends with ``via`` -> ``target``. Shortcuts
    are real paths, so they speed up convergence without changing the result. Once they are exhausted,
    doubling restarts to propagate values that have since arrived over other edges.
    """
    two_hop_paths, (n_edges,) = materialise_table_with_metrics(
        _join_preceding_edge(edges, keys), "count(*)"
    )
    while True:
        paths = two_hop_paths
        for exponent in range(1, max(n_edges.bit_length(), 2)):
            suffixes = paths.selectExpr(
                *keys, "source AS tail", "second AS head", "via", "target"
            )
            prefixes = paths.selectExpr(
                *keys, "source", "second", "via AS tail", "target AS head"
            )
            extended_paths = suffixes.join(prefixes, [*keys, "tail", "head"]).drop(
                "tail", "head"
            )
            paths, (n_paths,) = materialise_table_with_metrics(
                extended_paths, "count(*)"
            )
            yield paths.selectExpr(
                *keys, "source", "target", f"{(1 << exponent) + 1} AS hops"
            )
            if not n_paths:
                break


def _join_preceding_edge(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend each edge backwards into one two-hop path that does not return to its source."""
    parents = edges.groupBy(*keys, F.col("target").alias("via")).agg(
        F.min("source").alias("lowest"), F.max("source").alias("highest")
    )
    last_edges = edges.selectExpr(*keys, "source AS via", "target").distinct()
    source_sql = "IF(lowest = target, highest, lowest) AS source"
    paths = last_edges.join(parents, [*keys, "via"])
    paths = paths.selectExpr(*keys, source_sql, "via AS second", "via", "target")
    return paths.filter("source != target")


def rank_by_ancestry(
    nodes: DataFrame,
    keys: Sequence[str],
    level: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``rank``, ordering the nodes of each graph by ``level`` and then by ancestor path.

    ``nodes`` has ``keys``, ``label`` and ``parent``, which is null or a node one level up. Within a
    level, nodes with shorter paths sort first. Paths of equal length are compared from the root
    down using ``order_by``, which must have no ties.

    Uses prefix doubling: a rank encodes a path's last 1, 2, 4, ... nodes, and two adjacent ranks give
    the next. Sort keys stay fixed-size at any depth, and paths of n nodes take log2(n) iterations.
    """
    ranked = number_rows(nodes, keys, [level, *order_by], "rank")
    while True:
        ranked, (n_nodes, n_active) = materialise_table_with_metrics(
            ranked, "count(*)", "count(parent)"
        )
        if not n_active:
            return ranked.drop("parent")
        ancestors = ranked.selectExpr(
            *keys, "label AS parent", "rank AS upper", "parent AS beyond"
        )
        rank_pairs = (
            ranked.join(ancestors, [*keys, "parent"])
            .unionByName(ranked.filter("parent IS NULL"), allowMissingColumns=True)
            .drop("parent")
            .withColumnsRenamed({"beyond": "parent", "rank": "lower"})
        )
        ranked = number_rows(
            rank_pairs, keys, [level, "upper", "lower"], "rank", at_most=n_nodes
        )
        ranked = ranked.drop("upper", "lower")


def traverse_ancestors(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each node's ancestor path by following parent pointers.

    ``nodes`` has ``keys``, ``label``, ``parent`` (null for a root, otherwise another row's label) and
    ``step``, a struct with a ``label`` field. The result replaces the last two with ``trail``: the
    steps from the topmost ancestor to the node itself. On a cycle, it stops before a label repeats.

    Pointer jumping doubles the distance each iteration, so a path of n nodes takes log2(n) iterations.
    """
    passthrough_columns = [
        name for name in nodes.columns if name not in ("parent", "step")
    ]
    state = nodes.selectExpr(
        *passthrough_columns, "array(step) AS trail", "nullif(parent, label) AS next"
    )
    while True:
        state, n_active = materialise_counted(state, "next IS NOT NULL")
        if not n_active:
            return state.selectExpr(*passthrough_columns, "reverse(trail) AS trail")
        ancestors = state.selectExpr(
            *keys, "label AS next", "trail AS onward", "next AS beyond"
        )
        # Each node has one parent, so every label after the first duplicate is also a duplicate.
        extended_paths = (
            state.join(ancestors, [*keys, "next"])
            .withColumn("trail", F.array_union("trail", "onward"))
            .withColumn(
                "next", F.expr("IF(array_contains(trail.label, beyond), NULL, beyond)")
            )
        )
        state = state.filter("next IS NULL").unionByName(
            extended_paths.drop("onward", "beyond")
        )


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``label`` linked to another in ``pairs``, with its component's minimum as ``group``.

    Alternates large-star and small-star steps, which reattach a node's larger and then smaller
    neighbours to its neighbourhood minimum, until each component is a star. Long chains converge in a
    logarithmic number of iterations (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), and no single task processes all neighbours of a high-degree node.
    """
    edges = pairs.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    n_rows = F.count("*").alias("n_rows")
    while True:
        edges = materialise_as_table(edges.filter("high != low").distinct())
        nodes = GroupLookup(
            edges.selectExpr("stack(2, high, low, low, high) AS (label, neighbour)")
            .groupBy("label")
            .agg(F.expr("min(least(label, neighbour)) AS group"), n_rows),
            "count_if(group != label AND n_rows > 1)",
        )
        (n_unconverged,) = nodes.measured
        if not n_unconverged:
            return nodes.table.drop("n_rows")
        edges = nodes.join(edges.withColumnRenamed("low", "label"), ["label"])
        edges = materialise_as_table(edges.selectExpr("high", "group AS low"))
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"), n_rows)
        edges = join_groups(edges, min_neighbours, ["high"]).selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        )
