SELECT guid, min(time_local) AS first_time, max(time_local) AS last_time,
    count(DISTINCT session) AS visits,
    count(*) AS pageviews,
    count(DISTINCT ts::DATE) AS active_days,
    count(DISTINCT remote_addr) AS addresses,
    count(DISTINCT page) AS distinct_pages,
    (coalesce(sum(dwell_ms), 0) // 1000)::BIGINT AS total_seconds,
    count(DISTINCT session) FILTER (page = '/checkout/done') AS conversions,
    first(page ORDER BY views_of_page DESC, page) FILTER (NOT starts_with(page, '/static/'))
        AS top_page,
    last(remote_user ORDER BY ts, seq) FILTER (remote_user NOT IN ('', '-')) AS last_user
FROM (SELECT *, count(*) OVER (PARTITION BY guid, page) AS views_of_page FROM sessionized_views)
GROUP BY guid
