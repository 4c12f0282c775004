-- The rows below the header of each accepted sheet, with their raw labels.
SELECT release_id, dataset, row_idx, n_labels,
       cells[1] AS raw_0,
       if(n_labels > 1, cells[2], NULL) AS raw_1,
       if(n_labels > 2, cells[3], NULL) AS raw_2,
       if(n_labels > 3, cells[4], NULL) AS raw_3
FROM grid_rows JOIN detect_sheet_layouts USING (release_id, dataset)
WHERE row_idx > coalesce(month_row, year_row)
