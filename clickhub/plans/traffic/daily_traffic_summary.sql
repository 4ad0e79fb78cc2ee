WITH views AS (
    SELECT ts::DATE AS log_day, count(*) AS pageviews,
        count(DISTINCT guid) AS visitors, count(DISTINCT remote_addr) AS addresses
    FROM timed_requests
    GROUP BY log_day
)
SELECT log_day, pageviews, visitors, addresses,
    count(session) AS visits,
    count(*) FILTER (pagevisits = 1) AS bounces,
    bounces / nullif(visits, 0) AS bounce_rate,
    avg(pagevisits) AS mean_views,
    avg(seconds) AS mean_seconds
FROM views LEFT JOIN visit_facts ON started::DATE = log_day
GROUP BY log_day, pageviews, visitors, addresses
