SELECT *,
       (row_number() OVER (PARTITION BY release_id, root, facet ORDER BY facet_value) - 1)::INT
           AS position
FROM (
    SELECT release_id, root, 'year' AS facet, year AS facet_value FROM flow_links
    UNION
    SELECT release_id, root, 'province_territory', province_territory FROM flow_links
)
