WITH placed AS (
    SELECT * FROM grid_cells JOIN detect_sheet_layouts USING (release_id, dataset)
), year_cells AS (
    SELECT * FROM placed WHERE row_idx = year_row
)
SELECT release_id, dataset, col_idx, stripped::INT AS year, NULL::INT AS month, stripped AS period
FROM year_cells
WHERE month_row IS NULL AND is_year AND col_idx >= n_labels
QUALIFY col_idx - n_labels + 1
    = row_number() OVER (PARTITION BY release_id, dataset ORDER BY col_idx)
UNION ALL
SELECT release_id, dataset, col_idx, left(heading, 4)::INT, month,
       printf('%s-%02d', left(heading, 4), month)
FROM (
    SELECT m.release_id, m.dataset, m.col_idx, m.month, arg_max(y.stripped, y.col_idx) AS heading
    FROM placed m JOIN year_cells y USING (release_id, dataset)
    WHERE m.row_idx = m.month_row AND m.month IS NOT NULL
      AND m.col_idx >= m.n_labels AND y.col_idx <= m.col_idx
    GROUP BY ALL
)
WHERE regexp_matches(heading, '^[0-9]{4}')
