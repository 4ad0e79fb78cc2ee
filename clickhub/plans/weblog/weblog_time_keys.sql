SELECT seq, time_local,
    strftime(ts, '%Y-%m-%d') AS day_text,
    strftime(ts, '%Y%m%d') AS day_key,
    strftime(ts, '%Y-%m') AS month_key,
    strftime(ts, '%H') AS hour_key,
    strftime(ts, '%Y%m%d%H%M') AS minute_key,
    epoch_ms(ts) AS epoch_ms,
    epoch_ms(ts::DATE::TIMESTAMP) AS day_epoch_ms
FROM judged_lines
WHERE outcome = 'clean'
