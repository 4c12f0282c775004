WITH total_columns AS (
    SELECT release_id, dataset, col_idx, try_cast(left(stripped, 4) AS INT) AS year
    FROM grid_cells
    JOIN detect_sheet_layouts USING (release_id, dataset)
    ANTI JOIN flatten_period_headers USING (release_id, dataset, col_idx)
    WHERE row_idx = year_row AND month_row IS NOT NULL AND col_idx >= n_labels
      AND regexp_full_match(stripped, '[0-9]{4} Total')
), sums AS (
    SELECT release_id, dataset, row_idx, year,
           sum(value)::BIGINT AS month_sum, count(*)::INT AS n_months
    FROM body_figures
    GROUP BY ALL
)
SELECT release_id, dataset, row_idx, col_idx, year, coalesce(value, 0) AS published,
       month_sum, n_months, published - month_sum AS gap
FROM total_columns
JOIN sums USING (release_id, dataset, year)
LEFT JOIN grid_cells USING (release_id, dataset, row_idx, col_idx)
WHERE abs(gap) > 2 * (n_months + 1)
