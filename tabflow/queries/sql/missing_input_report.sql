WITH expected AS (
    SELECT DISTINCT release_id, unnest(['asylum', 'hc', 'imp', 'pr', 'study', 'tfw']) AS dataset
    FROM fact_files
)
SELECT release_id, dataset AS stream,
       CASE WHEN fact_files.dataset IS NULL THEN 'missing'
            WHEN fields IS NULL THEN 'empty' ELSE 'present' END AS status,
       if(fields IS NULL, NULL,
          [name FOR name IN ['year', 'value', 'total_flag'] IF NOT list_contains(fields, name)])
           AS missing_columns
FROM expected
LEFT JOIN fact_files USING (release_id, dataset)
LEFT JOIN (SELECT * FROM csv_records WHERE record_no = 0) USING (release_id, dataset)
