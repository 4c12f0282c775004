SELECT n.release_id, n.root, n.province_territory, n.year, n.label, n.inflow, n.outflow, n.value,
       n.first_parent AS parent, if(p.value > 0, 100 * n.value / p.value, NULL) AS share_pct
FROM sliced_nodes n
LEFT JOIN sliced_nodes p ON p.slice_id = n.slice_id AND p.label = n.first_parent
