WITH commands AS (
    SELECT *, replace(command, '\"', '') AS plain, string_split(plain, '"') AS pieces,
        if(pieces[1] IN ('/ISSERVER ', '/SQL ') AND len(pieces) > 2, nullif(pieces[2], ''), NULL)
            AS path,
        string_split(path, '\') AS parts
    FROM job_steps WHERE subsystem = 'SSIS'
)
SELECT step_uid, job_id, step_id,
    if(len(parts) > 1, array_to_string(parts[:-2], '\'), NULL) AS package_folder,
    parts[-1] AS package_name,
    CASE WHEN contains(plain, '/SERVER ') THEN nullif(upper(replace(
        split_part(substr(plain, strpos(plain, '/SERVER ') + 8), ' ', 1), '"', ''
    )), '') END AS package_server
FROM commands
