SELECT grain, period, count(*) AS pageviews, count(DISTINCT guid) AS visitors,
    count(DISTINCT session) AS visits, sum(bytes)::BIGINT AS bytes_sent
FROM (
    SELECT guid, session, bytes,
        unnest(['hour', 'day', 'month', 'all']) AS grain,
        unnest([time_local[1:13], time_local[1:10], time_local[1:7], 'all']) AS period
    FROM sessionized_views
)
GROUP BY grain, period
