SELECT release_id, stream, sum(value)::BIGINT AS total_value,
       row_number() OVER (PARTITION BY release_id ORDER BY sum(value) DESC, stream)::INT
           AS stream_rank,
       format('{:,}', sum(value)::BIGINT) AS total_text
FROM summarise_datasets
GROUP BY release_id, stream
