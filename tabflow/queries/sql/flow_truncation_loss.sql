SELECT release_id, level, count(*) AS n_edges, count(*) FILTER (amount != trunc(amount)) AS n_cut,
       sum(trunc(amount))::BIGINT AS shown_value, sum(amount)::DOUBLE AS exact_value,
       sum(amount - trunc(amount))::DOUBLE AS lost
FROM wide_edges
GROUP BY ALL
