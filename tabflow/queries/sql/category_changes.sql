WITH paths AS (
    SELECT DISTINCT release_id AS id, stream, category_1, category_2, category_3
    FROM graph_facts WHERE NOT total_flag AND stream IN ('pr', 'imp', 'tfw')
), sides AS (
    SELECT release_id, previous_release_id, stream, category_1, category_2, category_3, id
    FROM release_pairs JOIN paths USING (stream)
), later AS (
    SELECT * EXCLUDE (id) FROM sides WHERE id = release_id
), earlier AS (
    SELECT * EXCLUDE (id) FROM sides WHERE id = previous_release_id
)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
