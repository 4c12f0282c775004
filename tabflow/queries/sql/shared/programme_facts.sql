-- The facts of the yearly sheets, once trimmed and once untrimmed.
SELECT trimmed, release_id, dataset, row_idx, col_idx,
       l0 AS province_territory,
       if(l0 ILIKE '%not stated%', 'Not stated', l1) AS category_1,
       if(NOT total_flag AND l2 = l1, l2 || ' (subcategory)', l2) AS category_2,
       l3 AS category_3, total_flag, year,
       if(figure = '--' AND cell != '--', 0, value) AS value
FROM hierarchy_lines JOIN body_figures USING (release_id, dataset, row_idx)
WHERE dataset IN ('imp', 'tfw')
