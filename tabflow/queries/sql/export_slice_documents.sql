SELECT release_id, root, province_territory, year,
       coalesce(labels, []) AS nodes, coalesce(edges, []) AS links
FROM (
    SELECT slice_id, release_id, root, province_territory, year,
           list(label ORDER BY label) FILTER (value > 0) AS labels
    FROM sliced_nodes GROUP BY ALL
)
LEFT JOIN (
    SELECT slice_id, list(struct_pack(source, target, value) ORDER BY first_link) AS edges
    FROM live_edges GROUP BY ALL
) USING (slice_id)
