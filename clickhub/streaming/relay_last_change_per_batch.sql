WITH last_entry AS (
    SELECT *, count(*) OVER poll AS records
    FROM changed_rows
    WHERE is_subscribed
    WINDOW poll AS (PARTITION BY batch_id)
    QUALIFY entry_index = max(entry_index) OVER poll
), last_cells AS (
    SELECT batch_id, cell.col_name AS col_name,
        arg_max(coalesce(cell.col_value, ''), row_index) AS col_value
    FROM (SELECT *, unnest(cols) AS cell FROM last_entry)
    GROUP BY batch_id, cell.col_name
), merged AS (
    SELECT batch_id, list({col_name: col_name, col_value: col_value} ORDER BY col_name) AS cols
    FROM last_cells
    GROUP BY batch_id
)
SELECT batch_id, logfile_name, logfile_offset, execute_time, schema_name, table_name, event_type,
    coalesce(merged.cols, []) AS cols, records
FROM last_entry LEFT JOIN merged USING (batch_id)
WHERE row_index = 0
