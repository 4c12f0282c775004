WITH totals AS (
    SELECT release_id, year, stream,
           if(province_territory ILIKE '%not stated%', NULL,
              nullif(strip(province_territory), '')) AS province,
           coalesce(sum(value), 0)::BIGINT AS value
    FROM stacked_facts WHERE NOT total_flag AND stream != 'hc' GROUP BY ALL
)
SELECT release_id, coalesce(province, 'Not stated') AS province_territory, year,
       max(value) FILTER (stream = 'asylum') AS asylum,
       max(value) FILTER (stream = 'imp') AS imp,
       max(value) FILTER (stream = 'pr') AS pr,
       max(value) FILTER (stream = 'study') AS study,
       max(value) FILTER (stream = 'tfw') AS tfw,
       first(stream ORDER BY value DESC, stream) AS leading_stream
FROM totals
GROUP BY ALL
