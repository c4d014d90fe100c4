WITH pairs AS {{reachable}}
SELECT there.start_id AS object_id, min(there.end_id) AS unit, count(*) AS unit_size
FROM pairs there JOIN pairs back ON (back.start_id, back.end_id) = (there.end_id, there.start_id)
GROUP BY 1
