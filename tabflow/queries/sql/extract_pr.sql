WITH renamed AS (
    SELECT *,
           if(total_flag, l1,
              regexp_replace(strip(l1), '(?i)[\s\pZ]*-[\s\pZ]*total$', '')) AS c1,
           if(l2 = c1, l2 || ' (subcategory)', l2) AS c2,
           if(l3 = c2, l3 || ' (subcategory)', l3) AS c3
    FROM hierarchy_lines
    WHERE dataset = 'pr'
)
SELECT release_id, row_idx, col_idx, l0 AS province_territory,
       if(l0 ILIKE '%not stated%' AND n_labels > 1, 'Not stated', c1) AS category_1,
       c2 AS category_2, c3 AS category_3, total_flag, year_month, year, month, value
FROM renamed JOIN body_figures USING (release_id, dataset, row_idx)
