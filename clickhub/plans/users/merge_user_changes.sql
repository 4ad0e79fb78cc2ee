SELECT id, username, password_hash, nickname,
    CASE WHEN log_no = 0 THEN 'kept'
        WHEN min(log_no) OVER account = 0 THEN 'updated'
        ELSE 'inserted' END AS outcome,
    execute_time AS changed_at
FROM user_events
WINDOW account AS (PARTITION BY id)
QUALIFY log_no = max(log_no) OVER account AND event_type <> 'delete'
