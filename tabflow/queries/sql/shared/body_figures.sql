-- Every body row in every year or month column, blank cells included.
SELECT release_id, dataset, row_idx, col_idx, p.year, p.month, period AS year_month,
       cell, figure, number, coalesce(value, 0) AS value
FROM body_lines
JOIN flatten_period_headers p USING (release_id, dataset)
LEFT JOIN grid_cells USING (release_id, dataset, row_idx, col_idx)
