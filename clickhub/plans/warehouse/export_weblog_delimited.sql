SELECT
    concat_ws(
        chr(1), 'true', remote_addr, remote_user, time_local, request, status, body_bytes_sent,
        http_referer, http_user_agent, guid
    ) AS record,
    count(*) AS copies
FROM clean_weblog
GROUP BY record
