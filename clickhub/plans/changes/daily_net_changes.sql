WITH days AS (
    SELECT epoch_ms(execute_time)::DATE AS change_day, schema_name, table_name, row_id,
        arg_min(event_type, log_no) <> 'insert' AS was_there,
        arg_max(event_type, log_no) <> 'delete' AS is_there,
        arg_max(cols, log_no) AS cols,
        count(*) AS changes
    FROM keyed_changes
    GROUP BY change_day, schema_name, table_name, row_id
)
SELECT change_day, schema_name, table_name, row_id,
    CASE WHEN NOT was_there THEN 'insert' WHEN NOT is_there THEN 'delete' ELSE 'update' END
        AS net_event,
    cols, changes
FROM days
WHERE was_there OR is_there
