WITH sums AS (
    SELECT release_id, province_territory, year, month, coalesce(sum(value), 0)::BIGINT AS value
    FROM facts_asylum WHERE NOT total_flag GROUP BY ALL
)
SELECT *, median(value::DOUBLE) OVER series AS median_value, mad(value::DOUBLE) OVER series AS mad
FROM sums
WINDOW series AS (PARTITION BY release_id, province_territory)
QUALIFY count(*) OVER series >= 12 AND value > median_value + 6 * greatest(mad, 5)
