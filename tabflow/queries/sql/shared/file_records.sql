-- Every data record of the fact files with its fields by name, and with each of its faults.
WITH named AS (
    SELECT record.*, head.fields AS header, len(record.fields) - len(head.fields) AS surplus,
           [nullif(record.fields[list_position(head.fields, name)], '')
            FOR name IN ['country_citizenship', 'province_territory', 'category_1', 'category_2',
                         'category_3', 'claim_office_type', 'study_level', 'total_flag',
                         'year_month', 'year', 'month', 'value']] AS texts
    FROM csv_records AS record JOIN csv_records AS head USING (release_id, dataset)
    WHERE head.record_no = 0 AND record.record_no > 0
), parsed AS (
    SELECT *, replace(texts[12], ',', '') AS ungrouped, strip(ungrouped) AS figure,
           [NOT regexp_full_match(coalesce(text, '0'), '-?[0-9]{1,9}(\.0)?')
            FOR text IN texts[10:12]] AS not_whole
    FROM named
)
SELECT release_id, dataset, record_no, header, surplus,
       {'country_citizenship': texts[1], 'province_territory': texts[2], 'category_1': texts[3],
        'category_2': texts[4], 'category_3': texts[5], 'claim_office_type': texts[6],
        'study_level': texts[7], 'total_flag': lower(texts[8]) = 'true', 'year_month': texts[9],
        'year': try_cast(texts[10] AS INT), 'month': try_cast(texts[11] AS INT)} AS fact,
       if(regexp_full_match(figure, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
          try_cast(figure AS DECIMAL(35, 20)), NULL) AS amount,
       not_whole[1] AS bad_year, not_whole[2] AS bad_month,
       coalesce(lower(texts[8]), 'false') NOT IN ('true', 'false') AS bad_flag,
       CASE WHEN surplus > 0 THEN 'long' WHEN surplus < 0 THEN 'short'
            WHEN bad_year THEN 'year' WHEN bad_month THEN 'month'
            WHEN bad_flag THEN 'total_flag' WHEN not_whole[3] THEN 'value' END AS reason
FROM parsed
