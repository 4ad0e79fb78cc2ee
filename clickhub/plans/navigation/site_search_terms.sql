WITH searches AS (
    SELECT guid, next_page, regexp_extract(request, '[?&]q=([^&]*)', 1) AS typed,
        CASE WHEN regexp_full_match(typed, '([^%]|%[[:xdigit:]]{2})*')
            THEN url_decode(replace(typed, '+', ' ')) ELSE typed END AS decoded
    FROM browsed_views
    WHERE page = '/search'
)
SELECT
    trim(translate(decoded, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
        AS term,
    count(*) AS searches, count(DISTINCT guid) AS visitors,
    count(*) FILTER (regexp_full_match(next_page, '/item/[0-9]+')) AS item_clicks,
    count(*) FILTER (next_page = '/search') AS refinements,
    count(*) FILTER (next_page IS NULL) AS exits
FROM searches
GROUP BY term
