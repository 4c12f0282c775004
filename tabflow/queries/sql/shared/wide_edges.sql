-- The edges of the graphs in the wide table, with their exact amounts.
WITH cells AS (
    SELECT release_id, substr(heading, 2)::INT AS year,
           [nullif(nullif(nullif(strip(label), ''), 'nan'), 'NaN')
            FOR label IN [province_territory, category_1, category_2, category_3]] AS labels,
           replace(cell, ',', '') AS ungrouped, strip(ungrouped) AS figure
    FROM facts_wide UNPIVOT (cell FOR heading IN (COLUMNS('^y[0-9]{4}$')))
    WHERE NOT total_flag
), steps AS (
    SELECT *, try_cast(figure AS DECIMAL(27, 12)) AS amount, unnest([1, 2, 3]) AS level,
           ['IMP', if(labels[1] ILIKE '%not stated%', 'Not stated', labels[2]),
            labels[3], labels[4]]
               AS path
    FROM cells
    WHERE regexp_full_match(figure, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT release_id, level, labels[1] AS province_territory, year,
       path[level] AS source, path[level + 1] AS target, sum(amount) AS amount
FROM steps
WHERE amount != 0 AND province_territory IS NOT NULL AND source IS NOT NULL AND target IS NOT NULL
GROUP BY ALL
