SELECT ts::DATE AS log_day, wait_seconds,
    count(*) FILTER (received_at <= ts + to_seconds(wait_seconds)) AS arrived,
    count(*) AS lines,
    arrived / lines AS completeness
FROM (
    SELECT ts, received_at, unnest([60, 600, 3600, 7200, 21600, 86400, 259200]) AS wait_seconds
    FROM parsed_lines
    WHERE ts IS NOT NULL
)
GROUP BY log_day, wait_seconds
