WITH figures AS (
    SELECT struct_pack(publisher_id, province_territory, category_1, category_2, category_3, year)
               AS cell,
           release_id, recency, coalesce(sum(value), 0)::BIGINT AS value
    FROM facts_imp JOIN ordered_releases USING (release_id)
    WHERE NOT total_flag
    GROUP BY ALL
), starts AS (
    SELECT * FROM figures
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY cell ORDER BY recency)
)
SELECT cell.*, row_number() OVER history::INT AS version, value, release_id AS from_release,
       lead(release_id) OVER history AS to_release
FROM starts
WINDOW history AS (PARTITION BY cell ORDER BY recency)
