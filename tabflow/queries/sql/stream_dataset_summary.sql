SELECT release_id, stream, year, sum(value)::BIGINT AS value, count(*) AS n_rows
FROM build_unified_facts
WHERE NOT total_flag
GROUP BY ALL
