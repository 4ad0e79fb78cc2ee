SELECT order_id, placed.guid, ordered_at, count(seq) OVER (PARTITION BY order_id) AS matches,
    seq, time_local, remote_addr
FROM placed_orders AS placed
LEFT JOIN timed_requests AS seen
    ON seen.guid = placed.guid AND page = '/checkout/done'
    AND abs(epoch_ms(ts) - ordered_at) <= 300000
WHERE placed.guid NOT IN ('', '-')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY abs(epoch_ms(ts) - ordered_at), seq) = 1
