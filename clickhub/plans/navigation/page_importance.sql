WITH RECURSIVE links AS (
    SELECT from_page, to_page, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share
    FROM page_transitions
    WHERE from_page <> to_page
), nodes AS (
    SELECT page, sum(arrives)::BIGINT AS in_pages, sum(1 - arrives)::BIGINT AS out_pages,
        count(*) OVER () AS n
    FROM (SELECT unnest([from_page, to_page]) AS page, unnest([0, 1]) AS arrives FROM links)
    GROUP BY page
), scores (iteration, page, score) AS (
    SELECT 0, page, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, page,
        0.15::DOUBLE / n + 0.85::DOUBLE * (
            coalesce(received, 0) + coalesce(sum(score) FILTER (out_pages = 0) OVER (), 0) / n
        )
    FROM scores
    JOIN nodes USING (page)
    LEFT JOIN (
        SELECT to_page AS page, sum(score * share) AS received
        FROM scores JOIN links ON from_page = scores.page
        GROUP BY to_page
    ) USING (page)
    WHERE iteration < 20
)
SELECT page, score, in_pages, out_pages FROM scores JOIN nodes USING (page) WHERE iteration = 20
