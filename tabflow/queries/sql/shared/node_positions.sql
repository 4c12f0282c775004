-- The place of each live node in its slice, worked out one level at a time.
WITH RECURSIVE grouped AS (
    SELECT *, min(label) OVER (PARTITION BY slice_id, level, last_parent) AS smallest
    FROM sliced_nodes
), levels AS (
    SELECT slice_id, 1 AS level, list(label ORDER BY value DESC, label) AS labels
    FROM grouped WHERE level = 1 GROUP BY slice_id
    UNION ALL
    SELECT n.slice_id, n.level,
           list(label ORDER BY list_position(labels, last_parent) NULLS FIRST,
                         smallest, value DESC, label)
    FROM levels above JOIN grouped n ON n.slice_id = above.slice_id AND n.level = above.level + 1
    GROUP BY n.slice_id, n.level
)
SELECT slice_id, label,
       (row_number() OVER (
           PARTITION BY slice_id
           ORDER BY level NULLS LAST, list_position(labels, label), value DESC, label
       ) - 1)::INT AS position
FROM grouped LEFT JOIN levels USING (slice_id, level)
WHERE value > 0
