SELECT seq, valid, remote_addr, remote_user, time_local, request, status, body_bytes_sent,
    http_referer, http_user_agent, guid
FROM judged_lines
WHERE outcome = 'clean'
