WITH fates AS (
    SELECT release_id, dataset, count(row_idx) AS body_rows,
           count(*) FILTER (in_footer) AS footer_rows,
           count(*) FILTER (is_stray AND NOT in_footer) AS stray_rows,
           count(*) FILTER (NOT is_stray AND NOT in_footer) AS kept_rows
    FROM detect_sheet_layouts LEFT JOIN line_fates USING (release_id, dataset)
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT fates.*, count(period)::INT AS n_periods,
       arg_min(period, col_idx) AS first_period, arg_max(period, col_idx) AS last_period,
       any_value(kept_rows) * count(period) AS fact_rows
FROM fates LEFT JOIN flatten_period_headers USING (release_id, dataset)
GROUP BY ALL
