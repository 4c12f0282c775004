WITH shapes AS (
    SELECT release_id, dataset, year_row, n_labels, list_distinct(list(period)) AS periods
    FROM detect_sheet_layouts LEFT JOIN flatten_period_headers USING (release_id, dataset)
    WHERE status = 'ok'
    GROUP BY ALL
), paired AS (
    SELECT release_id, dataset, lag(release_id) OVER earlier AS previous_release_id,
           year_row - lag(year_row) OVER earlier AS header_shift,
           n_labels - lag(n_labels) OVER earlier AS label_change,
           periods, lag(periods) OVER earlier AS old_periods
    FROM shapes JOIN ordered_releases USING (release_id)
    WINDOW earlier AS (PARTITION BY publisher_id, dataset ORDER BY recency)
)
SELECT * EXCLUDE (periods, old_periods),
       (len(periods) - len(list_intersect(periods, old_periods)))::INT AS periods_added,
       (len(old_periods) - len(list_intersect(periods, old_periods)))::INT AS periods_lost
FROM paired
WHERE previous_release_id IS NOT NULL
