WITH totals AS (
    SELECT release_id, year, strip(country_citizenship) AS country,
           coalesce(sum(value), 0)::BIGINT AS value
    FROM facts_hc WHERE country != '' GROUP BY ALL
)
SELECT release_id, year, row_number() OVER (one_year ORDER BY value DESC, country)::INT
    AS country_rank,
       country AS country_citizenship, value,
       if(sum(value) OVER one_year > 0, 100 * value / sum(value) OVER one_year, NULL) AS share_pct
FROM totals
WINDOW one_year AS (PARTITION BY release_id, year)
QUALIFY country_rank <= 5
