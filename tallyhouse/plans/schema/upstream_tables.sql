WITH RECURSIVE nodes AS {{nodes}},
edges AS {{edges}},
reached(object_id, ancestor_id, depth) USING KEY (object_id, ancestor_id) AS (
    SELECT object_id, object_id, 0 FROM nodes
    UNION ALL
    SELECT DISTINCT r.object_id, parent_id, r.depth + 1
    FROM reached r
    JOIN edges ON child_id = r.ancestor_id
    ANTI JOIN recurring.reached seen ON seen.object_id = r.object_id AND seen.ancestor_id = parent_id
)
SELECT r.object_id, ancestor_id, own.object_name, ancestor.object_name AS ancestor_name, depth
FROM reached r
JOIN nodes own ON own.object_id = r.object_id
JOIN nodes ancestor ON ancestor.object_id = ancestor_id
WHERE depth > 0
