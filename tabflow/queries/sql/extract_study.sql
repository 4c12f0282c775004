SELECT release_id, row_idx, col_idx, l0 AS province_territory,
       if(l0 = 'Province/territory not stated Total', 'Education level not stated', l1)
           AS study_level,
       if(l0 = 'Province/territory not stated Total', false, total_flag) AS total_flag,
       year_month, year, month, value
FROM hierarchy_lines JOIN body_figures USING (release_id, dataset, row_idx)
WHERE dataset = 'study'
