WITH monthly AS (
    SELECT * FROM build_unified_facts WHERE NOT total_flag AND month IS NOT NULL
), latest AS (
    SELECT release_id, stream, max(year) AS last_year,
           arg_max(month, year * 12 + month) AS through_month
    FROM monthly GROUP BY ALL
), compared AS (
    SELECT release_id, stream, last_year AS year, through_month,
           sum(value) FILTER (monthly.year = last_year)::BIGINT AS value,
           sum(value) FILTER (monthly.year = last_year - 1 AND month <= through_month)::BIGINT
               AS previous_value
    FROM monthly JOIN latest USING (release_id, stream)
    GROUP BY ALL
)
SELECT *, if(previous_value > 0, 100 * (value - previous_value) / previous_value, NULL)
    AS growth_pct
FROM compared
