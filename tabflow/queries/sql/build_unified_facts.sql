SELECT release_id, stream, country_citizenship, province_territory,
       category_1, category_2, category_3, coalesce(total_flag, false) AS total_flag,
       year, month, coalesce(value, 0) AS value
FROM stacked_facts
