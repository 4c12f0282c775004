SELECT publisher_id, country_citizenship, year, month, arg_max(release_id, recency) AS release_id,
       first(value ORDER BY recency DESC, value DESC NULLS LAST) AS value,
       count(DISTINCT recency)::INT AS n_releases
FROM facts_hc JOIN ordered_releases USING (release_id)
GROUP BY ALL
