WITH windows AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY remote_addr ORDER BY ts
            RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING
        ) AS rate
    FROM parsed_lines
    WHERE status_code IS NOT NULL AND ts IS NOT NULL
), addresses AS (
    SELECT remote_addr,
        first(time_local ORDER BY rate DESC, ts) AS peak_start,
        max(rate) AS peak_requests,
        count(*) AS requests,
        count(*) FILTER (NOT valid) AS errors,
        count(DISTINCT guid) AS visitors
    FROM windows
    GROUP BY remote_addr
)
SELECT (row_number() OVER (ORDER BY peak_requests DESC, remote_addr))::INTEGER AS place, *
FROM addresses
QUALIFY place <= 100
