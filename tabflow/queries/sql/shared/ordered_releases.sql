-- The releases with a number that is higher for a newer one.
SELECT *, row_number() OVER (ORDER BY published_at NULLS FIRST, release_id) AS recency FROM releases
