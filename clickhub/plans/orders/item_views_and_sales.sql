WITH sold AS (
    SELECT '/item/' || cell['item_id'] AS item, cell['order_id'] AS order_id,
        CASE WHEN regexp_full_match(cell['quantity'], '[0-9]{1,4}')
            THEN cell['quantity']::BIGINT END AS quantity,
        CASE WHEN regexp_full_match(cell['price_cents'], '[0-9]{1,12}')
            THEN cell['price_cents']::BIGINT END AS price
    FROM live_rows
    WHERE source_table = ['shop', 'order_items'] AND item IS NOT NULL
), viewed AS (
    SELECT page AS item, guid FROM timed_requests WHERE regexp_full_match(page, '/item/[0-9]+')
)
SELECT item, count(guid) AS pageviews, count(DISTINCT guid) AS viewers,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(quantity * price), 0)::BIGINT AS revenue_cents,
    orders / nullif(viewers, 0) AS orders_per_viewer
FROM (SELECT * FROM sold UNION ALL BY NAME SELECT * FROM viewed)
GROUP BY item
