SELECT order_id, user_id, ordered_at, ordered_at + 900000 AS deadline
FROM placed_orders
WHERE NOT EXISTS (
    SELECT 1 FROM keyed_changes
    WHERE source_table = ['shop', 'payments'] AND event_type = 'insert'
        AND cell['order_id'] = order_id AND execute_time <= ordered_at + 900000
)
