WITH cleaned AS (
    SELECT release_id, year, month, total_flag, coalesce(value, 0) AS value,
           [nullif(nullif(nullif(strip(label), ''), 'nan'), 'NaN')
            FOR label IN [province_territory, category_1, category_2, category_3]] AS raw,
           [raw[1], regexp_replace(raw[2], '(?i)[\s\pZ]*-[\s\pZ]*total$', ''), raw[3], raw[4]]
               AS labels
    FROM facts_pr
), subtotals AS (
    SELECT release_id, year, month, labels,
           if(labels IS NOT DISTINCT FROM ['Total', NULL, NULL, NULL], 0,
              list_max([if(labels[n] IS NULL, NULL, n) FOR n IN [1, 2, 3, 4]])) AS depth,
           max(value) AS published
    FROM cleaned WHERE total_flag GROUP BY ALL
), covered AS (
    SELECT release_id, year, month, labels[:depth] AS prefix, count(*) AS n, sum(value) AS total
    FROM (SELECT *, unnest(range(5)) AS depth FROM cleaned WHERE NOT total_flag)
    GROUP BY ALL
)
SELECT s.release_id, labels[1] AS province_territory, labels[2] AS category_1,
       labels[3] AS category_2, labels[4] AS category_3, s.year, s.month, published,
       coalesce(n, 0) AS n_details, coalesce(total, 0)::BIGINT AS detail_sum,
       published - detail_sum AS gap, abs(gap) <= 2 * (n_details + 1) AS within_rounding
FROM subtotals s
LEFT JOIN covered c
    ON c.release_id = s.release_id AND c.year = s.year AND c.month = s.month
   AND prefix = labels[:depth]
