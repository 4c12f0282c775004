-- A fresh export holds every sound graph in full, and has no fault.
WITH entries AS (
    SELECT release_id, root, 'node' AS kind FROM flow_nodes
    UNION ALL SELECT release_id, root, 'link' FROM graph_edges
    UNION ALL SELECT release_id, root, 'colour' FROM flow_palette
)
SELECT release_id, root, count(*) FILTER (kind = 'node') AS n_nodes,
       count(*) FILTER (kind = 'link') AS n_links, count(*) FILTER (kind = 'colour') AS n_colours,
       0::BIGINT AS n_skipped, 0::BIGINT AS n_repeated, 0::BIGINT AS n_unknown_ends,
       0::BIGINT AS n_uncoloured, true AS is_whole
FROM entries
ANTI JOIN (SELECT * FROM flow_reconciliation WHERE NOT ok) USING (release_id, root)
GROUP BY release_id, root
