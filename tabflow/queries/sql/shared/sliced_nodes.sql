-- The nodes of every slice with their flows, parents, children and level.
WITH RECURSIVE slices AS (
    SELECT slice_id, release_id, root, province_territory, year, count(*) AS n_edges
    FROM sliced_edges GROUP BY ALL
), incoming AS (
    SELECT slice_id, target AS label, sum(value)::BIGINT AS inflow,
           arg_min(source, first_link) AS first_parent, arg_max(source, first_link) AS last_parent
    FROM sliced_edges GROUP BY ALL
), outgoing AS (
    SELECT slice_id, source AS label, sum(value)::BIGINT AS outflow,
           list(target ORDER BY target) AS children
    FROM sliced_edges GROUP BY ALL
), walks AS (
    SELECT slice_id, n_edges, root AS label, 0 AS steps FROM slices
    UNION
    SELECT w.slice_id, n_edges, target, steps + 1
    FROM walks w JOIN sliced_edges e ON e.slice_id = w.slice_id AND source = label
    WHERE steps < n_edges
)
SELECT *, coalesce(outflow, inflow) AS value
FROM incoming
FULL JOIN outgoing USING (slice_id, label)
JOIN slices USING (slice_id)
LEFT JOIN (SELECT slice_id, label, min(steps) AS level
FROM walks GROUP BY ALL) USING (slice_id, label)
