WITH states AS (
    SELECT row_id, log_no, execute_time,
        CASE WHEN event_type = 'delete' THEN 'deleted' ELSE coalesce(cell['status'], 'unknown') END
            AS state
    FROM keyed_changes
    WHERE source_table = ['shop', 'orders']
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY row_id ORDER BY log_no)
), moves AS (
    SELECT state AS from_status, lead(state) OVER in_order AS to_status,
        lead(execute_time) OVER in_order - execute_time AS ms
    FROM states
    WINDOW in_order AS (PARTITION BY row_id ORDER BY log_no)
)
SELECT from_status, to_status, count(*) AS moves, min(ms) AS min_ms,
    list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_ms,
    max(ms) AS max_ms, avg(ms) AS mean_ms
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
