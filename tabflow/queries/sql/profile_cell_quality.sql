SELECT release_id, dataset,
       count(row_idx) FILTER (coalesce(figure, '') = '') AS n_blank,
       count(*) FILTER (figure = '--') AS n_hidden,
       count(number) AS n_numbers,
       count(*) FILTER (number IS NULL AND figure NOT IN ('', '--')) AS n_unreadable,
       count(*) FILTER (number < 0 OR number % 5 != 0) AS n_irregular
FROM detect_sheet_layouts LEFT JOIN body_figures USING (release_id, dataset)
WHERE status = 'ok'
GROUP BY ALL
