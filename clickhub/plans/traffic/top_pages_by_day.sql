WITH daily AS (
    SELECT ts::DATE AS log_day, page, count(*) AS pageviews, count(DISTINCT guid) AS visitors
    FROM timed_requests
    WHERE NOT starts_with(page, '/static/')
    GROUP BY log_day, page
)
SELECT today.log_day,
    (row_number() OVER (PARTITION BY today.log_day ORDER BY today.pageviews DESC, today.page))::INT
        AS place,
    today.page, today.pageviews, today.visitors,
    coalesce(yesterday.pageviews, 0) AS previous_pageviews
FROM daily AS today
LEFT JOIN daily AS yesterday
    ON yesterday.page = today.page AND yesterday.log_day = today.log_day - 1
QUALIFY place <= 20
