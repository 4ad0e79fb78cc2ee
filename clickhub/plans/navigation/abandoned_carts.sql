WITH visits AS (
    SELECT guid, intime,
        max(time_local) FILTER (page = '/cart') AS cart_time,
        arg_max(page, visit_step) FILTER (regexp_full_match(page, '/item/[0-9]+')) AS last_item,
        arg_max(page, visit_step) FILTER (page IN ('/cart', '/checkout/done')) AS ended_with
    FROM sessionized_views
    GROUP BY guid, intime
)
SELECT visits.guid, visits.intime, cart_time, last_item, min(later.intime) AS recovered_at
FROM visits
LEFT JOIN visit_facts AS later
    ON later.guid = visits.guid AND later.converted AND later.intime > visits.intime
    AND later.started <= cart_time::TIMESTAMP + INTERVAL 7 DAY
WHERE ended_with = '/cart'
GROUP BY ALL
