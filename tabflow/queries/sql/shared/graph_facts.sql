-- The charted datasets' facts under their graph's root, with cleaned labels.
WITH cleaned AS (
    SELECT *,
           [nullif(nullif(nullif(strip(label), ''), 'nan'), 'NaN')
            FOR label IN [province_territory, category_1, category_2, category_3]] AS labels,
           stream IN ('asylum', 'study') AS is_flat
    FROM stacked_facts
    WHERE stream != 'hc'
)
SELECT release_id, stream,
       CASE stream WHEN 'asylum' THEN 'Asylum' WHEN 'study' THEN 'Study' ELSE upper(stream) END
           AS root,
       coalesce(labels[1], if(is_flat, 'Province/Territory not stated', NULL))
           AS province_territory,
       if(NOT is_flat AND labels[1] ILIKE '%not stated%', 'Not stated', labels[2]) AS branch,
       labels[2] AS category_1, labels[3] AS category_2, labels[4] AS category_3,
       total_flag, year, value
FROM cleaned
