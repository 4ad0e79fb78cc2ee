WITH bracketed AS (
    SELECT seq, regexp_extract_all(line, '\[([^\]]*)\]', 1)[1] AS time_text FROM legacy_log
), parts AS (
    SELECT *,
        try_strptime(time_text[1:20], '%d/%b/%Y:%H:%M:%S') AS wall_clock,
        coalesce(TRY_CAST(time_text[23:24] AS INT) * 60 + TRY_CAST(time_text[25:26] AS INT), 0)
            * CASE WHEN time_text[22] = '-' THEN -1 ELSE 1 END AS minutes_east
    FROM bracketed
), moments AS (
    SELECT *,
        CASE WHEN regexp_full_match(
                time_text, '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2}( [+-]\d\d[0-5]\d)?'
            )
            AND abs(minutes_east) <= 18 * 60 AND year(wall_clock) > 0
            THEN wall_clock - to_minutes(minutes_east) END AS ts
    FROM parts
)
SELECT seq, time_text,
    CASE WHEN ts IS NULL THEN 'invalid' WHEN length(time_text) = 20 THEN 'log' ELSE 'gmt' END
        AS layout,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_local,
    strftime(ts, '%d/%b/%Y:%H:%M:%S') AS log_time,
    epoch_ms(ts) AS epoch_ms
FROM moments
