WITH sheets AS (
    SELECT release_id, dataset, max(len(cells)) AS width FROM grid_rows GROUP BY ALL
), years AS (
    SELECT release_id, dataset, row_idx, col_idx,
           count(*) OVER line AS in_row,
           count(*) OVER (line ORDER BY col_idx RANGE BETWEEN CURRENT ROW AND 4 FOLLOWING) AS in_run
    FROM grid_cells
    WHERE is_year AND row_idx < 12
    WINDOW line AS (PARTITION BY release_id, dataset, row_idx)
), first_year AS (
    SELECT release_id, dataset, row_idx AS year_at, col_idx AS first_col
    FROM years JOIN sheets USING (release_id, dataset)
    WHERE CASE WHEN dataset IN ('imp', 'tfw')
                   THEN in_run = 5 AND col_idx >= 2 AND col_idx < least(8, width - 5)
               WHEN dataset = 'pr' THEN in_row >= 5
               WHEN dataset = 'asylum' THEN in_row >= 3
               WHEN dataset = 'study' THEN in_row >= 4 AND row_idx < 10 END
    QUALIFY row_number() OVER (PARTITION BY release_id, dataset ORDER BY row_idx, col_idx) = 1
), first_months AS (
    SELECT release_id, dataset, min(row_idx) AS months_at
    FROM (SELECT release_id, dataset, row_idx FROM grid_cells GROUP BY ALL HAVING count(month) >= 6)
    JOIN first_year USING (release_id, dataset)
    WHERE row_idx > year_at AND row_idx < 10
    GROUP BY ALL
)
SELECT release_id, dataset,
       CASE WHEN dataset = 'hc' THEN 'ok'
            WHEN dataset NOT IN ('imp', 'tfw', 'pr', 'asylum', 'study') THEN 'unknown_dataset'
            WHEN year_at IS NULL THEN 'no_years'
            WHEN dataset = 'study' AND months_at IS NULL THEN 'no_months'
            WHEN dataset IN ('imp', 'tfw', 'pr') AND first_col NOT BETWEEN 1 AND 4 THEN 'bad_depth'
            ELSE 'ok' END AS status,
       if(status = 'ok', coalesce(year_at, 2), NULL)::INT AS year_row,
       if(status = 'ok',
          CASE dataset WHEN 'hc' THEN 4 WHEN 'pr' THEN year_at + 2
                       WHEN 'asylum' THEN year_at + 1 WHEN 'study' THEN months_at END,
          NULL)::INT AS month_row,
       if(status = 'ok',
          CASE dataset WHEN 'hc' THEN 1 WHEN 'asylum' THEN 2 WHEN 'study' THEN 2 ELSE first_col END,
          NULL)::INT AS n_labels
FROM sheets
LEFT JOIN first_year USING (release_id, dataset)
LEFT JOIN first_months USING (release_id, dataset)
