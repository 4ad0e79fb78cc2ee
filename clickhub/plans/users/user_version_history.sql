WITH effective AS (
    SELECT *, CASE WHEN event_type <> 'delete' THEN [username, password_hash, nickname] END AS state
    FROM user_events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY log_no)
), closed AS (
    SELECT *, lead(execute_time) OVER (PARTITION BY id ORDER BY log_no) AS valid_to FROM effective
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY log_no))::INTEGER AS version_no,
    username, password_hash, nickname,
    execute_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM closed
WHERE event_type <> 'delete'
