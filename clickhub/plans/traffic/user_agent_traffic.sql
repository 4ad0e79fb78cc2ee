SELECT user_agent, count(*) AS requests,
    count(DISTINCT guid) AS visitors, count(DISTINCT remote_addr) AS addresses,
    count(*) FILTER (starts_with(request, '/static/')) AS asset_requests,
    count(*) / sum(count(*)) OVER () AS share
FROM judged_lines
WHERE outcome = 'clean'
GROUP BY user_agent
