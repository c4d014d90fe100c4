SELECT parent_server AS server_name, parent_database AS database_name, parent_name AS object_name,
    count(*) AS reference_count,
    rank() OVER (PARTITION BY parent_server, parent_database ORDER BY count(*) DESC) AS reference_rank
FROM {{edges}}
GROUP BY 1, 2, 3
