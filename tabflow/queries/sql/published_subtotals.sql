SELECT release_id, province_territory, category_1, category_2, category_3, year,
       coalesce(sum(value), 0)::BIGINT AS value, count(DISTINCT month)::INT AS n_months
FROM facts_pr
WHERE total_flag
GROUP BY ALL
