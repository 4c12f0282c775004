WITH kinds (dataset, root, is_flat, levels) AS (
    VALUES ('pr', 'PR', false, ['category_1', 'category_2', 'category_3']),
           ('imp', 'IMP', false, ['category_1', 'category_2', 'category_3']),
           ('tfw', 'TFW', false, ['category_1', 'category_2']),
           ('asylum', 'Asylum', true, ['claim_office_type']),
           ('study', 'Study', true, ['study_level'])
), details AS (
    SELECT *, [nullif(nullif(nullif(strip(label), ''), 'nan'), 'NaN') FOR label IN [
                  fact.province_territory,
                  CASE dataset WHEN 'asylum' THEN fact.claim_office_type
                               WHEN 'study' THEN fact.study_level ELSE fact.category_1 END,
                  fact.category_2, fact.category_3]] AS labels
    FROM file_records JOIN kinds USING (dataset)
    WHERE list_has_all(header, levels || ['province_territory', 'year', 'value'])
      AND surplus = 0 AND NOT bad_year AND NOT bad_flag AND fact.year IS NOT NULL AND amount != 0
      AND (NOT fact.total_flag OR NOT list_contains(header, 'total_flag'))
), paths AS (
    SELECT release_id, root, fact.year, amount, unnest(range(len(levels) + 1))::INT AS level,
           coalesce(labels[1], if(is_flat, 'Province/Territory not stated', NULL))
               AS province_territory,
           [root, if(NOT is_flat AND labels[1] ILIKE '%not stated%', 'Not stated', labels[2]),
            labels[3], labels[4]] AS path
    FROM details
), steps AS (
    SELECT *, path[level] AS source, path[level + 1] AS target,
           province_territory IS NOT NULL AND if(level = 0, path[2], source) IS NOT NULL AS flows
    FROM paths
    WHERE target IS NOT NULL
), checks AS (
    SELECT release_id, root, sum(amount)::DOUBLE AS held,
           sum(if(flows, amount, 0))::DOUBLE AS carried
    FROM steps GROUP BY release_id, root, level, target
), verdicts AS (
    SELECT release_id, root,
           bool_and(abs(held - carried) <= 1e-8 + 1e-5 * abs(carried)) AS reconciled
    FROM checks GROUP BY ALL
)
SELECT release_id, root, level, province_territory, year, source, target,
       trunc(sum(amount))::BIGINT AS value, reconciled
FROM steps JOIN verdicts USING (release_id, root)
WHERE flows AND level > 0
GROUP BY ALL
