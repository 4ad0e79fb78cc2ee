SELECT log_day,
    count(*) FILTER (active_day = log_day) AS daily_visitors,
    count(*) FILTER (cohort_day = log_day) AS new_visitors,
    daily_visitors - new_visitors AS returning_visitors,
    count(DISTINCT guid) FILTER (active_day >= log_day - 6) AS weekly_visitors,
    daily_visitors / weekly_visitors AS stickiness,
    count(DISTINCT guid) AS total_visitors
FROM (SELECT DISTINCT active_day AS log_day FROM visitor_days)
JOIN visitor_days ON active_day <= log_day
GROUP BY log_day
