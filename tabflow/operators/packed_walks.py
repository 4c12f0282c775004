"""SQL builders for traversing a graph stored in one row as an ``edges`` array of structs.

Each traversal visits a label once and scans the graph once per visit, so its cost is at most
quadratic in the size of the graph, regardless of topology.
"""

from tabflow.functions.evaluation import let

_EMPTY_LABELS = "CAST(array() AS ARRAY<STRING>)"
_ALL_LABELS = "array_union(edges.source, edges.target)"


def assign_components_sql(seeds_sql: str, neighbours_sql: str) -> str:
    """Build SQL that assigns labels to components by breadth-first search from each seed in turn.

    A component contains its seed and every label reachable from it through unassigned labels.
    ``neighbours_sql`` gives the labels adjacent to those in ``walk.frontier``. The result has the
    assigned ``labels`` and, in the same order, their seeds in ``owners``.
    """
    next_state_sql = """struct(
        found AS frontier,
        concat(walk.labels, found) AS labels,
        concat(walk.owners, array_repeat(
            IF(size(near) > 0, element_at(walk.owners, -1), get(found, 0)), size(found))) AS owners,
        size(found) = 0 AS is_over)"""
    next_frontier_sql = (
        "IF(size(near) > 0, near, slice(array_except(starts, walk.labels), 1, 1))"
    )
    step_sql = let(
        "near",
        f"array_except({neighbours_sql}, walk.labels)",
        let("found", next_frontier_sql, next_state_sql),
    )
    initial_state_sql = f"""struct(
        {_EMPTY_LABELS} AS frontier,
        {_EMPTY_LABELS} AS labels,
        {_EMPTY_LABELS} AS owners,
        false AS is_over)"""
    traversal_sql = f"aggregate({_ALL_LABELS}, {initial_state_sql}, (walk, unused) -> IF(walk.is_over, walk, {step_sql}))"
    return let("starts", seeds_sql, traversal_sql)


def reverse_postorder_sql(seeds_sql: str) -> str:
    """Build SQL listing the labels reachable from the seeds in depth-first reverse postorder."""
    children_sql = f"IF(size(w.path) = 0, {seeds_sql}, filter(edges, e -> e.source = w.path[0]).target)"
    step_sql = let(
        "next",
        f"slice(array_except({children_sql}, concat(w.path, w.finished)), 1, 1)",
        """IF(size(next) > 0,
            struct(concat(next, w.path) AS path, w.finished AS finished),
            struct(
                slice(w.path, 2, size(w.path)) AS path,
                concat(slice(w.path, 1, 1), w.finished) AS finished))""",
    )
    # Each label takes two steps: one to push it onto the stack and one to pop it.
    return f"""aggregate(
        sequence(1, 2 * size({_ALL_LABELS})),
        struct({_EMPTY_LABELS} AS path, {_EMPTY_LABELS} AS finished),
        (w, unused) -> {step_sql}).finished"""
