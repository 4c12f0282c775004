SELECT release_id, root,
       (row_number() OVER (PARTITION BY release_id, root ORDER BY level, label) - 1)::INT
           AS node_id,
       level, label
FROM (
    SELECT release_id, root, level, target AS label FROM graph_steps WHERE target IS NOT NULL
    UNION
    SELECT release_id, root, 0, root FROM graph_facts
)
