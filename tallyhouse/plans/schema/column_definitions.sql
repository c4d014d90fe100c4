WITH lines AS (
    SELECT object_id, column_id,
        if(column_id = 1, '[', ',[') || column_name || '] ' || type_name || CASE
            WHEN type_name IN ('decimal', 'numeric') THEN format('({}, {})', num_precision, num_scale)
            WHEN NOT regexp_full_match(type_name, 'n?(var)?char|(var)?binary') THEN ''
            WHEN max_length = -1 THEN '(MAX)'
            ELSE format('({})', max_length // if(type_name LIKE 'n%', 2, 1))
        END || if(is_nullable IS false, ' NOT NULL', ' NULL') AS line
    FROM catalog_columns
)
SELECT object_id, object_name, count(*) AS column_count,
    string_agg(line, chr(10) ORDER BY column_id) AS definition
FROM lines JOIN catalog_objects USING (object_id)
WHERE type_desc = 'USER_TABLE'
GROUP BY 1, 2
