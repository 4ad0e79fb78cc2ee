WITH placed AS (
    SELECT order_id, ordered_at, log_no,
        CASE WHEN regexp_full_match(user_id, '[0-9]{1,18}') THEN user_id::BIGINT END AS user_id
    FROM placed_orders
)
SELECT order_id, ordered_at, user_id,
    CASE WHEN user_id IS NULL THEN 'guest'
        WHEN event_type IS NULL THEN 'unknown'
        WHEN event_type = 'delete' THEN 'deleted'
        ELSE 'present' END AS user_state,
    CASE WHEN user_state = 'present' THEN username END AS username,
    CASE WHEN user_state = 'present' THEN nickname END AS nickname
FROM placed LEFT JOIN user_events ON id = user_id AND user_events.log_no < placed.log_no
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY user_events.log_no DESC) = 1
