WITH shapes AS (
    SELECT schema_name, table_name, logfile_name, logfile_offset, execute_time,
        list_transform(cols, lambda cell: cell.col_name) AS names,
        row_number() OVER (source_table ORDER BY logfile_name, logfile_offset, row_index) AS n,
        count(*) OVER source_table AS total
    FROM changed_rows
    WHERE NOT redelivered AND len(cols) > 0
    WINDOW source_table AS (PARTITION BY schema_name, table_name)
), openings AS (
    SELECT *, lag(names, 1, []) OVER (PARTITION BY schema_name, table_name ORDER BY n) AS former
    FROM shapes
    QUALIFY names <> former
)
SELECT schema_name, table_name,
    (row_number() OVER in_order)::INTEGER AS version_no,
    array_to_string(names, ',') AS column_names,
    coalesce(array_to_string(list_filter(names, lambda x: x NOT IN former), ','), '') AS added,
    coalesce(array_to_string(list_filter(former, lambda x: x NOT IN names), ','), '') AS dropped,
    logfile_name, logfile_offset, execute_time,
    coalesce(lead(n) OVER in_order, total + 1) - n AS changes
FROM openings
WINDOW in_order AS (PARTITION BY schema_name, table_name ORDER BY n)
