-- The clean requests that have a valid time, each with the seconds since its visitor's last one.
SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY guid ORDER BY ts, seq), ts) AS gap
FROM judged_lines
WHERE outcome = 'clean' AND ts IS NOT NULL
