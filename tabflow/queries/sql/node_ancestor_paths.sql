WITH RECURSIVE parents AS (
    SELECT release_id, root, target AS top_label, arg_max(source, link_idx) AS parent
    FROM flow_links GROUP BY ALL
), climbs AS (
    SELECT release_id, root, label, label AS top_label, [label] AS labels
    FROM (SELECT DISTINCT release_id, root, unnest([source, target]) AS label FROM flow_links)
    WHERE label != root
    UNION ALL
    SELECT release_id, root, label, parent, list_prepend(parent, labels)
    FROM climbs JOIN parents USING (release_id, root, top_label)
    WHERE parent != root AND NOT list_contains(labels, parent)
)
SELECT release_id, root, label, array_to_string(labels, ' > ') AS path, top_label,
       len(labels)::INT AS depth
FROM climbs
QUALIFY len(labels) = max(len(labels)) OVER (PARTITION BY release_id, root, label)
