WITH RECURSIVE pairs AS (
    SELECT DISTINCT release_id, root, source, target FROM flow_links
), reach AS (
    SELECT * FROM pairs
    UNION
    SELECT r.release_id, r.root, r.source, p.target
    FROM reach r JOIN pairs p
        ON p.release_id = r.release_id AND p.root = r.root AND p.source = r.target
)
SELECT release_id, root, source AS label, min(target) AS cycle_group, count(*)::INT AS group_size
FROM (SELECT * FROM reach INTERSECT SELECT release_id, root, target, source FROM reach)
GROUP BY ALL
