WITH figures AS (
    SELECT release_id AS id, year,
           [province_territory, category_1, category_2, category_3, month::VARCHAR] AS cell,
           coalesce(sum(value), 0) AS value
    FROM facts_pr WHERE NOT total_flag GROUP BY ALL
), pairs AS (
    SELECT release_id, previous_release_id FROM release_pairs WHERE stream = 'pr'
)
SELECT release_id, previous_release_id, year,
       count(*) FILTER (earlier.value IS NULL) AS cells_added,
       count(*) FILTER (later.value IS NULL) AS cells_removed,
       count(*) FILTER (later.value != earlier.value) AS cells_changed,
       count(*) FILTER (later.value = earlier.value) AS cells_same,
       coalesce(sum(later.value - earlier.value), 0)::BIGINT AS net_revision
FROM (SELECT * FROM pairs JOIN figures ON id = release_id) later
FULL JOIN (SELECT * FROM pairs JOIN figures ON id = previous_release_id) earlier
USING (release_id, previous_release_id, year, cell)
GROUP BY ALL
