SELECT release_id, root, province_territory, year, label, level, value, position
FROM sliced_nodes JOIN node_positions USING (slice_id, label)
