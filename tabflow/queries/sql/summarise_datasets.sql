SELECT release_id, stream, year, coalesce(sum(value), 0)::BIGINT AS value
FROM stacked_facts
WHERE total_flag IS NOT TRUE
GROUP BY ALL
