SELECT as_of, row_id AS order_id, cell['user_id'] AS user_id, cell['status'] AS status,
    amount AS amount_cents, cell['coupon'] AS coupon, execute_time AS changed_at
FROM (
    SELECT *, unnest([DATE '2024-02-26', DATE '2024-03-04', DATE '2024-03-11']) AS as_of
    FROM keyed_changes
)
WHERE source_table = ['shop', 'orders'] AND execute_time < epoch_ms(as_of::TIMESTAMP)
QUALIFY log_no = max(log_no) OVER (PARTITION BY as_of, row_id) AND event_type <> 'delete'
