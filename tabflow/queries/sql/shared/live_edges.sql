-- The edges whose two ends have a positive value.
SELECT e.*
FROM sliced_edges e
JOIN sliced_nodes s ON s.slice_id = e.slice_id AND s.label = e.source
JOIN sliced_nodes t ON t.slice_id = e.slice_id AND t.label = e.target
WHERE s.value > 0 AND t.value > 0
