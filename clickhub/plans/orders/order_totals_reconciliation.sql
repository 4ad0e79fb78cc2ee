WITH items AS (
    SELECT cell['order_id'] AS row_id, count(*) AS n,
        sum(CASE WHEN regexp_full_match(cell['quantity'], '[0-9]{1,4}')
            AND regexp_full_match(cell['price_cents'], '[0-9]{1,12}')
            THEN cell['quantity']::BIGINT * cell['price_cents']::BIGINT END) AS cents
    FROM live_rows WHERE source_table = ['shop', 'order_items'] GROUP BY 1
), paid AS (
    SELECT cell['order_id'] AS row_id, count(*) AS n, sum(amount) AS cents
    FROM live_rows WHERE source_table = ['shop', 'payments'] GROUP BY 1
)
SELECT row_id AS order_id, cell['status'] AS status, amount AS amount_cents,
    coalesce(items.n, 0) AS item_rows, coalesce(items.cents, 0)::BIGINT AS items_cents,
    coalesce(paid.n, 0) AS payments, coalesce(paid.cents, 0)::BIGINT AS paid_cents,
    CASE WHEN amount IS NULL THEN 'no_amount'
        WHEN item_rows = 0 THEN 'no_items'
        WHEN items_cents <> amount THEN 'items_differ'
        WHEN payments = 0 THEN 'unpaid'
        WHEN paid_cents <> amount THEN 'payment_differs'
        ELSE 'ok' END AS finding
FROM live_rows LEFT JOIN items USING (row_id) LEFT JOIN paid USING (row_id)
WHERE source_table = ['shop', 'orders']
