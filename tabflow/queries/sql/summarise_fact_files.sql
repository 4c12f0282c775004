WITH dated AS (
    SELECT *, CASE WHEN list_contains(header, 'year') THEN fact.year
                   WHEN list_contains(header, 'year_month')
                       THEN try_cast(regexp_extract(fact.year_month, '^[0-9]{4}') AS INT)
                   ELSE 2023 END AS year
    FROM file_records
    WHERE reason IS NULL AND fact.total_flag IS NOT TRUE
)
SELECT release_id, dataset AS stream, year, coalesce(sum(amount), 0)::BIGINT AS value
FROM dated
WHERE year IS NOT NULL AND dataset IN ('asylum', 'hc', 'imp', 'pr', 'study', 'tfw')
GROUP BY ALL
