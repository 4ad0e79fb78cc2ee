-- Each order's first insert.
SELECT row_id AS order_id, execute_time AS ordered_at, log_no, amount,
    cell['user_id'] AS user_id, cell['guid'] AS guid
FROM keyed_changes
WHERE source_table = ['shop', 'orders'] AND event_type = 'insert'
QUALIFY log_no = min(log_no) OVER (PARTITION BY row_id)
