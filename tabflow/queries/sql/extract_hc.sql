SELECT release_id, row_idx, col_idx, top AS country_citizenship, year_month, year, month, value
FROM line_fates JOIN body_figures USING (release_id, dataset, row_idx)
WHERE dataset = 'hc' AND NOT in_footer AND NOT is_stray
