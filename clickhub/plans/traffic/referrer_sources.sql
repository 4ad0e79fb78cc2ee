SELECT source, count(*) AS visits, count(DISTINCT guid) AS visitors,
    sum(pagevisits)::BIGINT AS pageviews,
    count(*) FILTER (pagevisits = 1) AS bounces,
    count(*) FILTER (converted) AS conversions
FROM visit_facts
GROUP BY source
