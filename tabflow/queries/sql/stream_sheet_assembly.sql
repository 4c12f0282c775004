SELECT release_id, dataset, count(*) AS n_rows, min(row_idx) AS first_row, max(row_idx) AS last_row,
       max(len(cells))::INT AS width, last_row - first_row + 1 - n_rows AS missing_rows
FROM grid_rows
GROUP BY release_id, dataset
