WITH spans AS (
    SELECT date_trunc('minute', started) AS opens, date_trunc('minute', ended) AS closes
    FROM visit_facts
)
SELECT strftime(moment, '%Y-%m-%d %H:%M') AS log_minute,
    count(*) AS open_visits,
    count(*) FILTER (moment = opens) AS started,
    count(*) FILTER (moment = closes) AS ended
FROM (SELECT *, unnest(generate_series(opens, closes, INTERVAL 1 MINUTE)) AS moment FROM spans)
GROUP BY moment
