WITH records AS (
    SELECT *, epoch_ms(execute_time)::DATE AS change_day,
        CASE WHEN row_index = 0 AND NOT redelivered
            THEN epoch_ms(date_trunc('millisecond', polled_at)) - execute_time END AS lag_ms
    FROM changed_rows
)
SELECT change_day, schema_name, table_name,
    count(*) FILTER (row_index = 0) AS entries,
    count(*) FILTER (row_index = 0 AND redelivered) AS redelivered_entries,
    count(*) FILTER (NOT redelivered AND event_type = 'insert') AS inserted_rows,
    count(*) FILTER (NOT redelivered AND event_type = 'update') AS updated_rows,
    count(*) FILTER (NOT redelivered AND event_type = 'delete') AS deleted_rows,
    count(lag_ms) FILTER (event_type NOT IN ('insert', 'update', 'delete')) AS other_entries,
    max(lag_ms) AS max_lag_ms,
    avg(lag_ms) AS mean_lag_ms
FROM records
GROUP BY change_day, schema_name, table_name
