SELECT publisher_id, stream, release_id, count(*) AS fact_rows,
       sum(if(total_flag, 0, value))::BIGINT AS detail_value
FROM build_unified_facts JOIN ordered_releases USING (release_id)
GROUP BY publisher_id, stream, release_id, recency
QUALIFY recency = max(recency) OVER (PARTITION BY publisher_id, stream)
