WITH qualifying AS (
    SELECT *, snapshot_at::DATE AS snapshot_date,
        [p.row_count FOR p IN partition_list IF p.index_id IN (0, 1)] AS counts
    FROM catalog_snapshots
    WHERE type_desc = 'USER_TABLE' AND NOT is_system AND len(counts) > 0
),
daily AS (
    SELECT object_id, snapshot_date, server_name, database_name, schema_name, object_name,
        list_sum(counts)::BIGINT AS row_count
    FROM qualifying
    QUALIFY row_number() OVER (PARTITION BY object_id, snapshot_date ORDER BY snapshot_at DESC) = 1
),
compared AS (
    SELECT d.*,
        lag(d.snapshot_date) OVER in_order AS previous_date,
        lag(d.row_count) OVER in_order AS previous_rows,
        c.row_count AS closing_rows,
        m.row_count AS rows_pm, q.row_count AS rows_pq, y.row_count AS rows_py
    FROM daily d
    LEFT JOIN daily c ON c.object_id = d.object_id AND c.snapshot_date
        = least(last_day(d.snapshot_date), (SELECT max(snapshot_at)::DATE FROM catalog_snapshots))
    LEFT JOIN daily m
        ON m.object_id = d.object_id AND m.snapshot_date = {{months_back(d.snapshot_date, 1)}}
    LEFT JOIN daily q
        ON q.object_id = d.object_id AND q.snapshot_date = {{months_back(d.snapshot_date, 3)}}
    LEFT JOIN daily y
        ON y.object_id = d.object_id AND y.snapshot_date = {{months_back(d.snapshot_date, 12)}}
    WINDOW in_order AS (PARTITION BY d.object_id ORDER BY d.snapshot_date)
)
SELECT * EXCLUDE (closing_rows, rows_pm, rows_pq, rows_py),
    {{growth(row_count, previous_rows)}} AS growth,
    {{growth_ratio(row_count, previous_rows)}} AS growth_ratio,
    closing_rows,
    rows_pm, {{growth(row_count, rows_pm)}} AS mom, {{growth_ratio(row_count, rows_pm)}} AS mom_ratio,
    rows_pq, {{growth(row_count, rows_pq)}} AS qoq, {{growth_ratio(row_count, rows_pq)}} AS qoq_ratio,
    rows_py, {{growth(row_count, rows_py)}} AS yoy, {{growth_ratio(row_count, rows_py)}} AS yoy_ratio
FROM compared
