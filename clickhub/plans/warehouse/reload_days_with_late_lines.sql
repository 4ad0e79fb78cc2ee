SELECT whole.dt,
    whole.raw_lines - coalesce(early.raw_lines, 0) AS new_lines,
    new_lines > 0 AS rewritten,
    coalesce(early.pageview_rows, 0) AS first_pageviews,
    coalesce(early.visit_rows, 0) AS first_visits,
    whole.pageview_rows AS final_pageviews,
    whole.visit_rows AS final_visits
FROM daily_load_counts AS whole
LEFT JOIN daily_load_counts AS early ON early.dt = whole.dt AND early.stage = 'early'
WHERE whole.stage = 'all'
