WITH touches AS (
    SELECT coalesce(source, 'unattributed') AS source, coalesce(amount, 0) AS revenue,
        row_number() OVER (PARTITION BY order_id ORDER BY started) AS n,
        count(*) OVER (PARTITION BY order_id) AS total
    FROM placed_orders
    LEFT JOIN visit_facts
        ON visit_facts.guid = placed_orders.guid AND visit_facts.guid NOT IN ('', '-')
        AND epoch_ms(started) BETWEEN ordered_at - 7 * 86400000 AND ordered_at
)
SELECT source,
    count(*) FILTER (n = 1) AS first_orders,
    coalesce(sum(revenue) FILTER (n = 1), 0)::BIGINT AS first_cents,
    count(*) FILTER (n = total) AS last_orders,
    coalesce(sum(revenue) FILTER (n = total), 0)::BIGINT AS last_cents,
    sum(revenue / total) AS linear_cents
FROM touches
GROUP BY source
