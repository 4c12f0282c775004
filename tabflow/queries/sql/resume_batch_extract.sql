WITH facts AS (
    SELECT release_id, dataset, total_flag, value FROM extract_imp_tfw
    UNION ALL SELECT release_id, 'hc', false, value FROM extract_hc
    UNION ALL SELECT release_id, 'pr', total_flag, value FROM extract_pr
    UNION ALL SELECT release_id, 'asylum', total_flag, value FROM extract_asylum
    UNION ALL SELECT release_id, 'study', total_flag, value FROM extract_study
)
SELECT release_id, dataset, if(any_value(l.status) = 'ok', 'loaded', 'rejected') AS status,
       count(value) AS fact_rows,
       count(*) FILTER (total_flag) AS subtotal_rows,
       coalesce(sum(value) FILTER (NOT total_flag), 0)::BIGINT AS detail_value
FROM detect_sheet_layouts l LEFT JOIN facts USING (release_id, dataset)
GROUP BY release_id, dataset
