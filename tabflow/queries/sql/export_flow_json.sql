WITH ids AS (
    SELECT release_id, label, max(node_id) AS id FROM flow_nodes WHERE root = 'IMP' GROUP BY ALL
)
SELECT e.release_id,
       row_number() OVER (
           PARTITION BY e.release_id ORDER BY e.year, province_territory, s.id, t.id, level
       ) - 1 AS link_idx,
       s.id AS source_id, t.id AS target_id, source, target, value, province_territory,
       e.year::VARCHAR AS year
FROM build_flow_imp e
JOIN ids s ON s.release_id = e.release_id AND s.label = source
JOIN ids t ON t.release_id = e.release_id AND t.label = target
WHERE reconciled
