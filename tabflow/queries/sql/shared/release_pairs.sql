-- Per stream, each release that has details with its publisher's previous one that has some.
SELECT stream, release_id,
       lag(release_id) OVER (PARTITION BY publisher_id, stream ORDER BY recency)
           AS previous_release_id
FROM (SELECT DISTINCT release_id, stream FROM stacked_facts WHERE NOT total_flag)
JOIN ordered_releases USING (release_id)
QUALIFY previous_release_id IS NOT NULL
