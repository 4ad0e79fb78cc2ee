WITH RECURSIVE nodes AS (
    SELECT page, count(*) AS pageviews FROM browsed_views GROUP BY page
), chances (moves, page, pageviews, probability) AS (
    SELECT 0, page, pageviews, (page = '/checkout/done')::DOUBLE FROM nodes
    UNION ALL
    SELECT moves + 1, page, pageviews,
        CASE WHEN page = '/checkout/done' THEN 1 ELSE coalesce(onward, 0) / pageviews END
    FROM chances
    LEFT JOIN (
        SELECT from_page AS page, sum(transitions * chances.probability) AS onward
        FROM chances JOIN page_transitions ON to_page = chances.page
        GROUP BY from_page
    ) USING (page)
    WHERE moves < 20
)
SELECT page, pageviews, probability FROM chances WHERE moves = 20
