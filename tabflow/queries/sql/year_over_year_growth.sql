WITH totals AS (
    SELECT release_id, stream, category_1, year, coalesce(sum(value), 0)::BIGINT AS value
    FROM stacked_facts
    WHERE NOT total_flag AND stream IN ('imp', 'tfw')
    GROUP BY ALL
)
SELECT t.*,
       if(sum(t.value) OVER programme > 0, 100 * t.value / sum(t.value) OVER programme, NULL)
           AS share_pct,
       p.value AS previous_value,
       if(p.value > 0, 100 * (t.value - p.value) / p.value, NULL) AS growth_pct
FROM totals t
LEFT JOIN totals p
    ON p.release_id = t.release_id AND p.stream = t.stream AND p.year = t.year - 1
   AND p.category_1 IS NOT DISTINCT FROM t.category_1
WINDOW programme AS (PARTITION BY t.release_id, t.stream, t.year)
