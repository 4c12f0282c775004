-- Sheet rows without their repeats.
SELECT DISTINCT release_id, dataset, row_idx, cells FROM sheet_rows
