-- The edges of every graph.
SELECT release_id, root, level, province_territory, year, source, target, sum(value)::BIGINT
    AS value
FROM graph_steps
WHERE source IS NOT NULL AND target IS NOT NULL AND province_territory IS NOT NULL
GROUP BY ALL
