WITH newest AS (
    SELECT publisher_id, root, arg_max(release_id, recency) AS newest_release_id
    FROM graph_facts JOIN ordered_releases USING (release_id)
    GROUP BY ALL
), held AS (
    SELECT publisher_id, root, release_id, count(*) AS n_links,
           sum(if(level = 1, value, 0))::BIGINT AS root_value
    FROM checked_edges JOIN ordered_releases USING (release_id)
    WHERE reconciled
    GROUP BY publisher_id, root, release_id, recency
    QUALIFY recency = max(recency) OVER (PARTITION BY publisher_id, root)
)
SELECT * FROM newest LEFT JOIN held USING (publisher_id, root)
