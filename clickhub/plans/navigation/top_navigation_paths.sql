WITH collapsed AS (
    SELECT * FROM browsed_views WHERE page IS DISTINCT FROM next_page
), stretches AS (
    SELECT session, page AS page_1, lead(page, 1) OVER visit AS page_2,
        lead(page, 2) OVER visit AS page_3, lead(page, 3) OVER visit AS page_4
    FROM collapsed
    WINDOW visit AS (PARTITION BY session ORDER BY visit_step)
), paths AS (
    SELECT path_length, page_1, page_2, page_3, page_4,
        count(DISTINCT session) AS visits, count(*) AS occurrences
    FROM (
        SELECT 4 AS path_length, * FROM stretches WHERE page_4 IS NOT NULL
        UNION ALL
        SELECT 3, * REPLACE (NULL AS page_4) FROM stretches WHERE page_3 IS NOT NULL
    )
    GROUP BY ALL
)
SELECT path_length,
    (row_number() OVER (
        PARTITION BY path_length
        ORDER BY visits DESC, occurrences DESC, page_1, page_2, page_3, page_4
    ))::INTEGER AS place,
    * EXCLUDE (path_length)
FROM paths
QUALIFY place <= 100
