WITH RECURSIVE reached (page, click_depth, via_page) USING KEY (page) AS (
    SELECT DISTINCT page, 0, NULL::VARCHAR FROM browsed_views WHERE page = '/'
    UNION ALL
    SELECT to_page, min(click_depth) + 1, min(from_page)
    FROM reached JOIN page_transitions ON from_page = page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached)
    GROUP BY to_page
)
SELECT * FROM (SELECT DISTINCT page FROM browsed_views) LEFT JOIN reached USING (page)
