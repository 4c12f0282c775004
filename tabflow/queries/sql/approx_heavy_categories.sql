SELECT category_1, category_2, category_3, sum(value)::BIGINT AS approx_value,
       (sum(sum(value)) OVER ())::BIGINT AS total_value
FROM facts_pr
WHERE NOT total_flag AND value > 0
GROUP BY category_1, category_2, category_3
QUALIFY approx_value >= 0.005 * total_value
