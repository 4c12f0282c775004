-- The edges of every slice; a slice has a number of its own.
SELECT *, dense_rank() OVER (ORDER BY release_id, root, province_territory, year) AS slice_id
FROM (
    SELECT release_id, root, province_territory, year, source, target,
           sum(value)::BIGINT AS value, count(*) AS n_links, min(link_idx) AS first_link
    FROM flow_links
    GROUP BY release_id, root, source, target, CUBE (province_territory, year)
)
