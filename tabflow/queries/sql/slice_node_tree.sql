SELECT release_id, root, province_territory, year, label, level, first_parent, last_parent,
       coalesce(children, []) AS children
FROM sliced_nodes
