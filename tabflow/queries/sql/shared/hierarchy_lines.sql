-- The kept rows with filled labels and subtotal flags, once trimmed and once untrimmed.
WITH kept AS (
    SELECT *, true AS trimmed FROM line_fates WHERE NOT in_footer AND NOT is_stray
    UNION ALL
    SELECT *, false FROM line_fates WHERE dataset IN ('imp', 'tfw')
), fill_0 AS (
    SELECT *, if(dataset != 'hc', last_value(top IGNORE NULLS) OVER (
        PARTITION BY release_id, dataset, trimmed ORDER BY row_idx DESC), top) AS l0
    FROM kept
), fill_1 AS (
    SELECT *, if(n_labels > 2, last_value(raw_1 IGNORE NULLS) OVER (
        PARTITION BY release_id, dataset, trimmed, l0 ORDER BY row_idx DESC), raw_1) AS l1
    FROM fill_0
), fill_2 AS (
    SELECT *, raw_3 AS l3, if(n_labels > 3, last_value(raw_2 IGNORE NULLS) OVER (
        PARTITION BY release_id, dataset, trimmed, l0, l1 ORDER BY row_idx DESC), raw_2) AS l2
    FROM fill_1
), runs AS (
    -- Within an unbroken run, a row's place in the sheet and among its like differ by a constant.
    SELECT *,
           row_number() OVER (PARTITION BY release_id, dataset, trimmed ORDER BY row_idx) AS n,
           row_number() OVER (PARTITION BY release_id, dataset, trimmed, l0 ORDER BY row_idx) AS n0,
           row_number() OVER (
               PARTITION BY release_id, dataset, trimmed, l0, l1 ORDER BY row_idx) AS n1,
           row_number() OVER (
               PARTITION BY release_id, dataset, trimmed, l0, l1, l2 ORDER BY row_idx) AS n2
    FROM fill_2
)
SELECT release_id, dataset, trimmed, row_idx, n_labels, l0, l1, l2, l3,
       row_idx IS NOT DISTINCT FROM total_row OR CASE
           WHEN l3 IS NOT NULL THEN 0
           WHEN l2 IS NOT NULL THEN count(l3) OVER (
               PARTITION BY release_id, dataset, trimmed, l0, l1, l2, n - n2 ORDER BY row_idx)
           WHEN l1 IS NOT NULL THEN count(l2) OVER (
               PARTITION BY release_id, dataset, trimmed, l0, l1, n - n1 ORDER BY row_idx)
           WHEN l0 IS NOT NULL THEN count(l1) OVER (
               PARTITION BY release_id, dataset, trimmed, l0, n - n0 ORDER BY row_idx)
           ELSE 0 END > 0 AS total_flag
FROM runs
