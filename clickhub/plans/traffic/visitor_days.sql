-- The days on which each visitor has a view, beside the first of them.
SELECT DISTINCT guid, ts::DATE AS active_day, min(ts::DATE) OVER (PARTITION BY guid) AS cohort_day
FROM timed_requests
