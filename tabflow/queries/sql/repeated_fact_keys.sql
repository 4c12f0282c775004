SELECT release_id, province_territory, category_1, category_2, category_3, year, month,
       count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT [value]) > 1 AS conflicting
FROM facts_pr
WHERE NOT total_flag
GROUP BY ALL
HAVING count(*) > 1
