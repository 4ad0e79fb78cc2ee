WITH items AS (
    SELECT session, page AS item, row_number() OVER (PARTITION BY session ORDER BY visit_step) AS n
    FROM browsed_views
    WHERE regexp_full_match(page, '/item/[0-9]+')
), pairs AS (
    SELECT here.item, there.item AS other_item, count(DISTINCT session) AS visits
    FROM (SELECT session, item, unnest(generate_series(n - 5, n + 5)) AS n FROM items) AS here
    JOIN items AS there USING (session, n)
    WHERE here.item <> there.item
    GROUP BY ALL
)
SELECT item,
    (row_number() OVER (PARTITION BY item ORDER BY visits DESC, other_item))::INTEGER AS place,
    other_item, visits, item_visits
FROM pairs
JOIN (SELECT item, count(DISTINCT session) AS item_visits FROM items GROUP BY item) USING (item)
QUALIFY place <= 10
