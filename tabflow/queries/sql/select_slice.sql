SELECT release_id, root, source, target, sum(value)::BIGINT AS value,
       (row_number() OVER (PARTITION BY release_id, root ORDER BY min(link_idx)) - 1)::INT
           AS position
FROM flow_links
WHERE year = '2022'
GROUP BY release_id, root, source, target
