-- One row per non-null cell, with each way of reading it.
SELECT *,
       strip(cell) AS stripped,
       regexp_full_match(stripped, '[0-9]{4}') AND stripped BETWEEN '1900' AND '2100' AS is_year,
       list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun',
                      'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], stripped) AS month,
       regexp_replace(cell, '[,\x{a0}\x{202f}]', '', 'g') AS ungrouped,
       strip(ungrouped) AS figure,
       CASE WHEN regexp_full_match(figure, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND abs(try_cast(figure AS DOUBLE)) < 1e15
            THEN try_cast(figure AS DOUBLE) END AS number,
       CASE WHEN figure = '--' THEN 2 ELSE coalesce(trunc(number), 0) END::BIGINT AS value
FROM (
    SELECT release_id, dataset, row_idx,
           (generate_subscripts(cells, 1) - 1)::INT AS col_idx, unnest(cells) AS cell
    FROM grid_rows
)
WHERE cell IS NOT NULL
