SELECT * REPLACE (
    nullif(province_territory, '') AS province_territory, nullif(category_1, '') AS category_1,
    nullif(category_2, '') AS category_2, nullif(category_3, '') AS category_3)
FROM facts_imp
