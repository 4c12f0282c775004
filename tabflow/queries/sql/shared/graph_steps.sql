-- Each non-zero detail once per level, with the label on that level and the one above it.
WITH kept AS (SELECT * FROM graph_facts WHERE NOT total_flag AND value != 0)
SELECT *, 0 AS level, NULL::VARCHAR AS source, root AS target FROM kept
UNION ALL SELECT *, 1, root, branch FROM kept
UNION ALL SELECT *, 2, branch, category_2 FROM kept
UNION ALL SELECT *, 3, category_2, category_3 FROM kept
