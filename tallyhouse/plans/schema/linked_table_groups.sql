WITH RECURSIVE edges AS {{edges}},
links(here, there) AS (
    SELECT child_id, parent_id FROM edges UNION SELECT parent_id, child_id FROM edges
),
reached(seed, object_id) AS (
    SELECT object_id, object_id FROM {{nodes}}
    UNION
    SELECT seed, there FROM reached JOIN links ON here = object_id WHERE seed < there
),
members AS (SELECT object_id, min(seed) AS group_id FROM reached GROUP BY 1)
SELECT object_id, object_name, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_tables,
    (SELECT count(*) FROM edges JOIN members holder ON holder.object_id = child_id
        WHERE holder.group_id = members.group_id) AS group_edges
FROM {{nodes}} JOIN members USING (object_id)
