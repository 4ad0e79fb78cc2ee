SELECT seq, session, remote_addr, time_local, request, visit_step,
    coalesce(dwell_ms, 60000) AS page_staylong,
    http_referer AS htp_referer, http_user_agent, body_bytes_sent AS body_bytes_send,
    status, guid, intime
FROM sessionized_views
