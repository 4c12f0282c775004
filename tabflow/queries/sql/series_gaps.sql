WITH months AS (
    SELECT release_id, province_territory, claim_office_type, make_date(year, month, 1) AS present,
           lead(make_date(year, month, 1)) OVER (
               PARTITION BY release_id, province_territory, claim_office_type ORDER BY year, month
           ) AS following
    FROM facts_asylum
    WHERE NOT total_flag AND value IS NOT NULL
)
SELECT release_id, province_territory, claim_office_type,
       strftime(present + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
       strftime(following - INTERVAL 1 MONTH, '%Y-%m') AS gap_end,
       (datediff('month', present, following) - 1)::INT AS n_months
FROM months
WHERE n_months > 0
