SELECT release_id, category_1, category_2,
       sum(amount) FILTER (year = 2015)::BIGINT AS y2015,
       sum(amount) FILTER (year = 2016)::BIGINT AS y2016,
       sum(amount) FILTER (year = 2017)::BIGINT AS y2017,
       sum(amount) FILTER (year = 2018)::BIGINT AS y2018,
       sum(amount) FILTER (year = 2019)::BIGINT AS y2019,
       sum(amount) FILTER (year = 2020)::BIGINT AS y2020,
       sum(amount) FILTER (year = 2021)::BIGINT AS y2021,
       sum(amount) FILTER (year = 2022)::BIGINT AS y2022,
       sum(amount) FILTER (year = 2023)::BIGINT AS y2023,
       sum(amount) FILTER (year = 2024)::BIGINT AS y2024,
       sum(amount) FILTER (year = 2025)::BIGINT AS y2025,
       sum(amount) FILTER (year NOT BETWEEN 2015 AND 2025)::BIGINT AS other_years,
       sum(amount)::BIGINT AS all_years
FROM (SELECT *, coalesce(value, 0) AS amount FROM facts_pr WHERE NOT total_flag)
GROUP BY ALL
