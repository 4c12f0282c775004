-- Each body row with its first label cleaned, and whether it is in the footer or a stray.
WITH cleaned AS (
    SELECT *,
           strip(raw_0) AS stripped,
           if(lower(stripped) = 'total', 'Total',
              regexp_replace(stripped, '(?i)[\s\pZ]+total$', '')) AS province,
           first_value(raw_0 IGNORE NULLS) OVER (
               PARTITION BY release_id, dataset ORDER BY row_idx
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_written
    FROM body_lines
), labelled AS (
    SELECT * EXCLUDE (stripped, province, next_written),
           CASE dataset
               WHEN 'hc' THEN stripped
               WHEN 'pr' THEN regexp_replace(province, '[\s\pZ]*-$', '')
               WHEN 'asylum'
                   THEN coalesce(raw_0, regexp_replace(next_written, '[\s\pZ]*-[\s\pZ]*Total$', ''))
               WHEN 'study' THEN if(lower(stripped) = 'province/territory not stated total',
                                    'Province/territory not stated Total', province)
               ELSE province END AS top
    FROM cleaned
), cut AS (
    SELECT *,
           max(row_idx) FILTER (
               if(dataset IN ('hc', 'asylum'), lower(strip(top)) = 'total', top = 'Total')
           ) OVER (PARTITION BY release_id, dataset) AS total_row
    FROM labelled
)
SELECT *,
       coalesce(row_idx > total_row OR dataset = 'hc' AND row_idx = total_row, false) AS in_footer,
       coalesce(dataset IN ('hc', 'asylum') AND top IS NULL
                OR dataset IN ('hc', 'asylum', 'pr') AND top IN ('', 'nan', 'NaN', 'None')
                OR dataset = 'hc' AND lower(top) = 'country of citizenship'
                OR dataset = 'pr' AND lower(top) IN ('province', 'territory'), false) AS is_stray
FROM cut
