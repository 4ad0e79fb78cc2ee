SELECT cohort_day, (active_day - cohort_day)::INTEGER AS day_no, count(*) AS visitors,
    cohort_size, count(*) / cohort_size AS retention
FROM visitor_days
JOIN (SELECT cohort_day, count(DISTINCT guid) AS cohort_size FROM visitor_days GROUP BY cohort_day)
    USING (cohort_day)
GROUP BY cohort_day, day_no, cohort_size
