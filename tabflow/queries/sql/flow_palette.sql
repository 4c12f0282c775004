SELECT ranked.*, colour
FROM (
    SELECT release_id, root, category_1 AS label, coalesce(sum(value), 0)::BIGINT AS total_value,
           (row_number() OVER (
               PARTITION BY release_id, root ORDER BY coalesce(sum(value), 0) DESC, category_1
           ) - 1)::INT AS colour_rank
    FROM graph_facts
    WHERE NOT total_flag AND category_1 IS NOT NULL
    GROUP BY release_id, root, category_1
) ranked
JOIN palette ON slot = colour_rank % 10
