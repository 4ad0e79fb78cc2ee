-- One row per visit, with everything that the reports ask of it.
WITH visits AS (
    SELECT guid, session, intime,
        first(remote_addr ORDER BY visit_step) AS remote_addr,
        max(time_local) AS outtime,
        first(request ORDER BY visit_step) AS inpage,
        last(request ORDER BY visit_step) AS outpage,
        first(http_referer ORDER BY visit_step) AS referal,
        count(*)::INTEGER AS pagevisits,
        min(ts) AS started,
        max(ts) AS ended,
        date_diff('second', min(ts), max(ts)) AS seconds,
        max(received_at) AS last_received,
        bool_or(page = '/checkout/done') AS converted
    FROM sessionized_views
    GROUP BY guid, session, intime
), hosts AS (
    SELECT *,
        replace(referal, '"', '') AS address,
        regexp_extract(
            translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '^https?://([^/:?#]*)', 1
        ) AS host
    FROM visits
)
SELECT *,
    CASE WHEN address IN ('', '-') THEN 'direct'
        WHEN host = '' THEN 'other'
        WHEN host = 'shop.example' THEN 'internal'
        ELSE host END AS source
FROM hosts
