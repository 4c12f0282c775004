SELECT publisher_id, province_territory, category_1, category_2, category_3, year, month,
       release_id, value
FROM facts_pr JOIN ordered_releases USING (release_id)
WHERE NOT total_flag
QUALIFY 1 = row_number() OVER (
    PARTITION BY publisher_id, province_territory, category_1, category_2, category_3, year, month
    ORDER BY recency DESC, value DESC NULLS LAST)
