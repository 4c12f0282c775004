-- For each node that can be reached in a slice, the last of the root's children that reaches it.
WITH RECURSIVE reach AS (
    SELECT slice_id, target AS branch, first_link, target AS label
    FROM sliced_edges WHERE source = root AND target != root
    UNION
    SELECT r.slice_id, branch, r.first_link, target
    FROM reach r JOIN sliced_edges e ON e.slice_id = r.slice_id AND source = label
    WHERE target != root
)
SELECT slice_id, label, arg_max(branch, first_link) AS branch FROM reach GROUP BY ALL
