WITH received AS (
    SELECT *, year(make_timestamp(epoch_us(received_at)))::INT AS received_year
    FROM ordered_releases
), chosen AS (
    SELECT as_of_year, publisher_id, stream, arg_max(release_id, recency) AS release_id
    FROM (SELECT DISTINCT release_id, stream FROM stacked_facts)
    JOIN received USING (release_id)
    JOIN (SELECT DISTINCT received_year AS as_of_year FROM received) ON received_year <= as_of_year
    GROUP BY ALL
)
SELECT as_of_year, stream, year, sum(value)::BIGINT AS value,
       count(DISTINCT publisher_id) AS n_publishers
FROM chosen JOIN summarise_datasets USING (release_id, stream)
GROUP BY ALL
