WITH served AS (
    SELECT *, time_local[1:13] AS log_hour,
        count(*) FILTER (NOT valid) OVER (PARTITION BY time_local[1:13], page) AS page_errors
    FROM parsed_lines
    WHERE status_code IS NOT NULL AND ts IS NOT NULL
)
SELECT log_hour, count(*) AS requests,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code >= 500) AS server_errors,
    (client_errors + server_errors) / requests AS error_rate,
    count(DISTINCT guid) FILTER (NOT valid) AS affected_visitors,
    first(page ORDER BY page_errors DESC, page) FILTER (NOT valid) AS top_error_page
FROM served
GROUP BY log_hour
