-- Every log line with all that can be read from it alone.
WITH tokenized AS (
    SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS all_tokens FROM access_log
), long_enough AS (
    SELECT *, CASE WHEN len(all_tokens) >= 12 THEN all_tokens END AS tokens FROM tokenized
), fields AS (
    SELECT seq, received_at, line,
        tokens[1] AS guid, tokens[2] AS remote_addr, tokens[3] AS remote_user,
        tokens[5] || ' ' || tokens[6] AS time_local,
        tokens[8] AS request, tokens[10] AS status, tokens[11] AS body_bytes_sent,
        tokens[12] AS http_referer,
        array_to_string(tokens[12:], '') AS http_user_agent,
        coalesce(array_to_string(tokens[13:], ' '), '') AS user_agent,
        CASE WHEN regexp_matches(tokens[5], '[^[:space:]]') THEN tokens[5] ELSE 'unknown' END
            AS event_time
    FROM long_enough
), typed AS (
    SELECT *,
        split_part(request, '?', 1) AS page,
        CASE WHEN regexp_full_match(status, '[+-]?[0-9]+')
            THEN TRY_CAST(status AS INTEGER) END AS status_code,
        CASE WHEN regexp_full_match(body_bytes_sent, '[0-9]{1,12}')
            THEN body_bytes_sent::BIGINT ELSE 0 END AS bytes,
        try_strptime(time_local, '%Y-%m-%d %H:%M:%S') AS lenient_time
    FROM fields
)
SELECT * EXCLUDE (lenient_time),
    CASE WHEN strftime(lenient_time, '%Y-%m-%d %H:%M:%S') = time_local AND year(lenient_time) > 0
        THEN lenient_time END AS ts,
    coalesce(abs(epoch_us(received_at) - epoch_us(ts)) <= 7200000000, false) AS on_time,
    CASE WHEN guid IS NULL THEN 'short'
        WHEN status_code IS NULL THEN 'bad_status'
        WHEN status_code >= 400 THEN 'http_error' END AS reject_reason,
    reject_reason IS NULL AS valid
FROM typed
