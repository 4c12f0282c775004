-- The edges of every graph, with whether the whole graph agrees with its facts.
SELECT *
FROM graph_edges
JOIN (SELECT release_id, root, bool_and(ok) AS reconciled FROM flow_reconciliation GROUP BY ALL)
USING (release_id, root)
