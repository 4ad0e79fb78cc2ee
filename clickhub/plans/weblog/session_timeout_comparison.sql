WITH settings AS (
    SELECT timeout_minutes, unnest([true, false]) AS inclusive
    FROM (SELECT unnest([5, 15, 30, 60]) AS timeout_minutes)
), repeated AS (
    SELECT guid, ts, seq, gap, unnest((SELECT list(settings) FROM settings), recursive := true)
    FROM timed_requests
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > 60 * timeout_minutes OR gap = 60 * timeout_minutes AND NOT inclusive)
            OVER (PARTITION BY timeout_minutes, inclusive, guid ORDER BY ts, seq) AS visit_no
    FROM repeated
), visits AS (
    SELECT timeout_minutes, inclusive,
        count(*) AS views, date_diff('second', min(ts), max(ts)) AS seconds
    FROM numbered
    GROUP BY timeout_minutes, inclusive, guid, visit_no
)
SELECT timeout_minutes, inclusive,
    count(views) AS visits,
    count(*) FILTER (views = 1) AS single_view_visits,
    coalesce(max(views), 0) AS longest_visit,
    coalesce(sum(seconds), 0)::BIGINT AS total_seconds
FROM settings LEFT JOIN visits USING (timeout_minutes, inclusive)
GROUP BY timeout_minutes, inclusive
