WITH held AS (
    SELECT release_id, root, level, target AS label, sum(value)::BIGINT AS fact_value
    FROM graph_steps WHERE target IS NOT NULL GROUP BY ALL
), carried AS (
    SELECT release_id, root, level, target AS label, sum(value) AS flow
    FROM graph_edges GROUP BY ALL
    UNION ALL
    SELECT release_id, root, 0, root, sum(value) FROM graph_edges WHERE level = 1 GROUP BY ALL
)
SELECT held.*, coalesce(flow, 0)::BIGINT AS edge_value, fact_value - edge_value AS gap,
       abs(gap) <= 1e-8 + 1e-5 * abs(edge_value) AS ok
FROM held LEFT JOIN carried USING (release_id, root, level, label)
