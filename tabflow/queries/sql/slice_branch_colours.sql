SELECT release_id, root, province_territory, year, label, branch,
       coalesce(colour, if(label = root, '#808080', '#999')) AS colour
FROM sliced_nodes
LEFT JOIN node_branches USING (slice_id, label)
LEFT JOIN chart_colours USING (release_id, root, branch)
