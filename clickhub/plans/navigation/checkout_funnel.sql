WITH item AS (
    SELECT session, min(visit_step) AS step, min(ts) AS reached
    FROM sessionized_views WHERE starts_with(page, '/item/') GROUP BY session
), cart AS (
    SELECT session, min(visit_step) AS step FROM sessionized_views JOIN item USING (session)
    WHERE page = '/cart' AND visit_step > item.step GROUP BY session
), checkout AS (
    SELECT session, min(visit_step) AS step FROM sessionized_views JOIN cart USING (session)
    WHERE page = '/checkout' AND visit_step > cart.step GROUP BY session
), done AS (
    SELECT session, min(ts) AS reached FROM sessionized_views JOIN checkout USING (session)
    WHERE page = '/checkout/done' AND visit_step > checkout.step GROUP BY session
)
SELECT started::DATE AS log_day, count(*) AS visits,
    count(item.step) AS reached_item,
    count(cart.step) AS reached_cart,
    count(checkout.step) AS reached_checkout,
    count(done.reached) AS reached_done,
    avg(date_diff('second', item.reached, done.reached)) AS mean_seconds_to_done
FROM visit_facts
LEFT JOIN item USING (session)
LEFT JOIN cart USING (session)
LEFT JOIN checkout USING (session)
LEFT JOIN done USING (session)
GROUP BY log_day
