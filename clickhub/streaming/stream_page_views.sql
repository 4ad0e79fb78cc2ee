WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY guid ORDER BY ts, seq) AS gap
    FROM judged_lines
    WHERE outcome = 'clean' AND on_time
), started AS (
    SELECT *,
        max(CASE WHEN gap IS NULL OR gap > INTERVAL 30 MINUTE THEN time_local END)
            OVER (PARTITION BY guid ORDER BY ts, seq) AS intime
    FROM gaps
)
SELECT seq, guid, time_local, request, intime,
    (row_number() OVER visit)::INTEGER AS visit_step,
    coalesce(date_diff('millisecond', ts, lead(ts) OVER visit), 60000) AS page_staylong
FROM started
WINDOW visit AS (PARTITION BY guid, intime ORDER BY ts, seq)
