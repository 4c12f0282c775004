-- All six fact tables with their nulls as they are.
SELECT 'pr' AS stream, * FROM facts_pr
UNION ALL BY NAME SELECT 'imp' AS stream, * FROM facts_imp
UNION ALL BY NAME SELECT 'tfw' AS stream, * FROM facts_tfw
UNION ALL BY NAME SELECT 'asylum' AS stream, *, claim_office_type AS category_1 FROM facts_asylum
UNION ALL BY NAME SELECT 'study' AS stream, *, study_level AS category_1 FROM facts_study
UNION ALL BY NAME SELECT 'hc' AS stream, *, false AS total_flag FROM facts_hc
