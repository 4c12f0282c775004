WITH shares AS (
    SELECT n.slice_id, n.label,
           if(p.value > 0, (2000 * n.value::HUGEINT + p.value) // (2 * p.value), 0) AS tenths
    FROM sliced_nodes n JOIN sliced_nodes p ON p.slice_id = n.slice_id AND p.label = n.first_parent
), drawn AS (
    SELECT *,
           ' (' || value_text
               || coalesce(', ' || tenths // 10 || '.' || tenths % 10 || '%', '') || ')'
               AS suffix
    FROM sliced_nodes
    JOIN node_positions USING (slice_id, label)
    JOIN short_forms USING (value)
    LEFT JOIN shares USING (slice_id, label)
    LEFT JOIN node_branches USING (slice_id, label)
    LEFT JOIN chart_colours USING (release_id, root, branch)
)
SELECT release_id, root, province_territory, year, label, value, position,
       coalesce(colour, if(label = root, '#808080', '#999')) AS colour,
       if(length(label || suffix) > 60, left(label, 60 - length(suffix)) || '...', label) || suffix
           AS caption
FROM drawn
