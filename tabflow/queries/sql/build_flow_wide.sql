SELECT * EXCLUDE (amount), trunc(amount)::BIGINT AS value FROM wide_edges
