SELECT seq, guid, time_local,
    lag(seq) OVER (PARTITION BY guid ORDER BY ts, seq) AS previous_seq,
    gap * 1000 AS gap_ms
FROM timed_requests
