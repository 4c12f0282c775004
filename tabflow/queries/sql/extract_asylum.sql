SELECT release_id, row_idx, col_idx,
       if(lower(strip(raw_1)) = 'total', 'Total',
          regexp_replace(strip(raw_1), '(?i)[\s\pZ]+total$', '')) AS province_territory,
       top AS claim_office_type,
       row_idx IS NOT DISTINCT FROM total_row
           OR coalesce(province_territory, '') = ''
              AND lower(strip(top)) NOT IN ('', 'other offices') AS total_flag,
       year_month, year, month, value
FROM line_fates JOIN body_figures USING (release_id, dataset, row_idx)
WHERE dataset = 'asylum' AND NOT in_footer AND NOT is_stray
