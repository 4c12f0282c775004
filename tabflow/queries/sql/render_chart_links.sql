SELECT e.release_id, e.root, province_territory, year, source, target, value,
       coalesce(colour, '#ccc') AS colour, value_text
FROM live_edges e
JOIN short_forms USING (value)
LEFT JOIN node_branches b ON b.slice_id = e.slice_id AND b.label = source
LEFT JOIN chart_colours c
    ON c.release_id = e.release_id AND c.root = e.root
   AND c.branch = if(source = e.root, target, b.branch)
