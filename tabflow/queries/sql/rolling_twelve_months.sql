WITH sums AS (
    SELECT release_id, province_territory, category_1, year, month,
           coalesce(sum(value), 0)::BIGINT AS value
    FROM facts_pr WHERE NOT total_flag GROUP BY ALL
)
SELECT s.*, sum(e.value)::BIGINT AS rolling_value, count(*)::INT AS months_present
FROM sums s
JOIN sums e
    ON e.release_id = s.release_id
   AND e.province_territory IS NOT DISTINCT FROM s.province_territory
   AND e.category_1 IS NOT DISTINCT FROM s.category_1
   AND (s.year - e.year) * 12 + s.month - e.month BETWEEN 0 AND 11
GROUP BY ALL
