SELECT seq, (ts::DATE - DATE '2024-03-01')::INTEGER AS day_offset, strftime(ts, '%Y%m%d') AS dt,
    guid, time_local, request
FROM timed_requests
WHERE day_offset IN (0, -1, -7)
