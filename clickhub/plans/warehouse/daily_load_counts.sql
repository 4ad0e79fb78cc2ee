-- What each day of the warehouse holds, built from the early lines alone and from all lines.
WITH dated AS (
    SELECT *,
        replace(event_time, '-', '') AS dt,
        unnest(CASE WHEN received_at < '2024-03-04 02:00:00' THEN ['early', 'all'] ELSE ['all'] END)
            AS stage
    FROM judged_lines
    WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\d')
        AND year(TRY_CAST(event_time AS DATE)) > 0
), gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY stage, dt, guid ORDER BY ts, seq), ts)
        AS gap
    FROM dated
    WHERE outcome = 'clean' AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY stage, dt, guid ORDER BY ts, seq)
        AS visit_no
    FROM gaps
), visits AS (
    SELECT stage, dt, count(*) AS views, date_diff('millisecond', min(ts), max(ts)) + 60000 AS dwell
    FROM numbered
    GROUP BY stage, dt, guid, visit_no
)
SELECT stage, dt,
    count(outcome) AS raw_lines,
    count(*) FILTER (outcome = 'clean') AS origin_rows,
    coalesce(sum(views), 0)::BIGINT AS pageview_rows,
    count(views) AS visit_rows,
    coalesce(sum(dwell), 0)::BIGINT AS staylong_sum,
    coalesce(max(views), 0) AS longest_visit
FROM (SELECT stage, dt, outcome FROM dated UNION ALL BY NAME SELECT * FROM visits)
GROUP BY stage, dt
