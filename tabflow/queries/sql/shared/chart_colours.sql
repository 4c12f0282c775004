-- The colour of each of a chart's top-level categories.
SELECT release_id, root, branch, colour
FROM (
    SELECT release_id, root, target AS branch,
           row_number() OVER (PARTITION BY release_id, root ORDER BY sum(value) DESC, target) - 1
               AS n
    FROM flow_links
    WHERE source = root
    GROUP BY release_id, root, target
)
JOIN palette ON slot = n % 10
