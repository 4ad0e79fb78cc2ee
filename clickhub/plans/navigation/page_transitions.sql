SELECT page AS from_page, next_page AS to_page, count(*) AS transitions,
    count(DISTINCT guid) AS visitors,
    count(*) / sum(count(*)) OVER (PARTITION BY page) AS probability
FROM browsed_views
WHERE next_page IS NOT NULL
GROUP BY page, next_page
