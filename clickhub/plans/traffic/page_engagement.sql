SELECT page, count(*) AS pageviews, count(DISTINCT guid) AS visitors,
    count(*) FILTER (visit_step = 1) AS entries,
    count(*) FILTER (dwell_ms IS NULL) AS exits,
    count(*) FILTER (visit_step = 1 AND dwell_ms IS NULL) AS bounces,
    exits / pageviews AS exit_rate,
    bounces / nullif(entries, 0) AS bounce_rate,
    avg(dwell_ms) AS mean_staylong
FROM sessionized_views
GROUP BY page
