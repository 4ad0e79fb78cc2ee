SELECT event_time,
    count(*) AS raw_lines,
    count(*) FILTER (outcome = 'short') AS short_lines,
    count(*) FILTER (outcome = 'bad_status') AS bad_status,
    count(*) FILTER (outcome = 'http_error') AS http_error,
    count(*) FILTER (outcome = 'excluded') AS excluded,
    count(*) FILTER (outcome = 'clean' AND ts IS NULL) AS bad_time,
    count(*) FILTER (outcome = 'clean' AND ts IS NOT NULL) AS pageviews,
    count(line) - count(DISTINCT line) AS repeated_lines,
    count(*) FILTER (received_at > ts + INTERVAL 2 HOUR) AS late_lines
FROM judged_lines
GROUP BY event_time
