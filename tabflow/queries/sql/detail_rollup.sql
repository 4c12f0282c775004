SELECT release_id, year, depth,
       if(depth >= 1, province_territory, NULL) AS province_territory,
       if(depth >= 2, category_1, NULL) AS category_1,
       if(depth >= 3, category_2, NULL) AS category_2,
       if(depth >= 4, category_3, NULL) AS category_3,
       coalesce(sum(value), 0)::BIGINT AS value
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM facts_pr WHERE NOT total_flag)
GROUP BY ALL
