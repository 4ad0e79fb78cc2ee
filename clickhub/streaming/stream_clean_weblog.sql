SELECT seq, outcome,
    CASE WHEN outcome = 'clean' THEN coalesce(strftime(ts, '%Y%m%d'), 'unknown') END AS dt,
    guid, time_local, request, status
FROM judged_lines
