WITH RECURSIVE units AS MATERIALIZED {{cycle_units}},
needs AS MATERIALIZED (
    SELECT c.unit AS later, p.unit AS earlier
    FROM {{edges}} JOIN units c ON c.object_id = child_id JOIN units p ON p.object_id = parent_id
    WHERE c.unit <> p.unit
),
waves(unit, wave) AS (
    SELECT unit, 1 FROM units
    UNION
    SELECT later, wave + 1 FROM waves JOIN needs ON earlier = unit
)
SELECT object_id, server_name, database_name, object_name, max(wave) AS load_wave
FROM {{nodes}} JOIN units USING (object_id) JOIN waves USING (unit)
GROUP BY ALL
