-- Timed requests with their visit, step and, unless they end the visit, measured dwell time.
WITH started AS (
    SELECT *,
        max(CASE WHEN gap IS NULL OR gap > 1800 THEN time_local END)
            OVER (PARTITION BY guid ORDER BY ts, seq) AS intime
    FROM timed_requests
)
SELECT *,
    md5(guid || ' ' || intime) AS session,
    (row_number() OVER visit)::INTEGER AS visit_step,
    date_diff('millisecond', ts, lead(ts) OVER visit) AS dwell_ms
FROM started
WINDOW visit AS (PARTITION BY guid, intime ORDER BY ts, seq)
