WITH sums AS (
    SELECT release_id, province_territory, month, year + (month - 1) / 12 AS t,
           coalesce(sum(value), 0)::DOUBLE AS y
    FROM facts_study WHERE NOT total_flag AND province_territory IS NOT NULL GROUP BY ALL
), centred AS (
    SELECT *, t - avg(t) OVER season AS dt, y - avg(y) OVER season AS dy
    FROM sums
    WINDOW season AS (PARTITION BY release_id, province_territory, month)
), slopes AS (
    SELECT release_id, province_territory, count(*)::INT AS n_months,
           regr_slope(dy, dt) AS slope_per_year
    FROM centred GROUP BY ALL HAVING count(*) >= 24
)
SELECT slopes.*, sqrt(avg((dy - slope_per_year * dt) ** 2)) AS rmse
FROM slopes JOIN centred USING (release_id, province_territory)
GROUP BY ALL
