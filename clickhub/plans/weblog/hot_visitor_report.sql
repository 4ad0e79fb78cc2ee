WITH hours AS (
    SELECT guid, time_local[1:13] AS busiest_hour, count(*) AS busiest_hour_views
    FROM timed_requests
    GROUP BY guid, busiest_hour
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY count(*) DESC, busiest_hour) = 1
), visitors AS (
    SELECT guid,
        sum(pagevisits)::BIGINT AS pageviews,
        sum(pagevisits) / sum(sum(pagevisits)) OVER () AS share,
        count(*) AS visits,
        max(pagevisits)::BIGINT AS longest_visit
    FROM visit_facts
    GROUP BY guid
)
SELECT (row_number() OVER (ORDER BY pageviews DESC, guid))::INTEGER AS place, *
FROM visitors JOIN hours USING (guid)
QUALIFY place <= 100
