SELECT release_id, stream, year, sum(value)::BIGINT AS value,
       sum(CASE WHEN value = 2 THEN 1 WHEN value >= 5 THEN greatest(5, value - 2)
           ELSE value END)::BIGINT
           AS low,
       sum(CASE WHEN value = 2 THEN 4 WHEN value >= 5 THEN value + 2 ELSE value END)::BIGINT
           AS high,
       count(*) FILTER (value = 2) AS n_hidden
FROM build_unified_facts
WHERE NOT total_flag
GROUP BY ALL
