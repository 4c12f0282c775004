SELECT release_id, count(DISTINCT stream)::INT AS n_streams, min(year) AS first_year,
       max(year) AS last_year, sum(value)::BIGINT AS total_value
FROM summarise_datasets
GROUP BY ALL
