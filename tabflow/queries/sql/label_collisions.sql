SELECT release_id, stream, label, list_sort(list_distinct(list(level))) AS levels,
       list_sort(list_distinct(list(parent))) AS parents
FROM (
    SELECT release_id, stream, unnest([1, 2, 3]) AS level,
           unnest([category_1, category_2, category_3]) AS label,
           unnest([NULL, category_1, category_2]) AS parent
    FROM graph_facts
    WHERE NOT total_flag
)
WHERE label IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT level) > 1 OR count(DISTINCT parent) > 1
