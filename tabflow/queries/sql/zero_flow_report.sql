WITH idle AS (
    SELECT slice_id, release_id, root, province_territory, year, label, top_label AS branch,
           if(depth = 1, label || ' > ' || label, path) || ' (0)' AS path_text
    FROM (SELECT DISTINCT slice_id, release_id, root, province_territory, year FROM sliced_edges)
    JOIN node_ancestor_paths USING (release_id, root)
    ANTI JOIN (SELECT slice_id, label FROM sliced_nodes WHERE value != 0) USING (slice_id, label)
)
SELECT release_id, root, province_territory, year, label, path_text,
       coalesce(colour, '#999999') AS colour,
       (row_number() OVER (PARTITION BY slice_id ORDER BY path_text, label) - 1)::INT AS position
FROM idle LEFT JOIN chart_colours USING (release_id, root, branch)
