SELECT strftime(opens, '%Y-%m-%d %H:%M:%S') AS window_start, count(*) AS requests,
    count(*) FILTER (NOT valid) AS errors, count(DISTINCT guid) AS visitors,
    sum(bytes)::BIGINT AS bytes_sent
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS opens
    FROM parsed_lines
    WHERE on_time AND status_code IS NOT NULL
)
GROUP BY opens
