SELECT coalesce(cell['status'], 'unknown') AS status, count(*) AS live_orders,
    coalesce(sum(amount), 0)::BIGINT AS amount_cents,
    count(*) - count(amount) AS unpriced_orders
FROM live_rows
WHERE source_table = ['shop', 'orders']
GROUP BY status
