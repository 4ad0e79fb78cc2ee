WITH RECURSIVE sections AS (
    SELECT session, visit_step, regexp_extract(page, '^[^/]*/?[^/]*') AS section
    FROM browsed_views
    QUALIFY section IS DISTINCT FROM lag(section) OVER (PARTITION BY session ORDER BY visit_step)
), held (session, pattern, pattern_length, earliest_end) AS (
    SELECT session, section, 1, min(visit_step) FROM sections GROUP BY session, section
    UNION ALL
    SELECT session, pattern || ' ' || section, pattern_length + 1, min(visit_step)
    FROM held JOIN sections USING (session)
    WHERE visit_step > earliest_end AND pattern_length < 4
    GROUP BY session, pattern, section, pattern_length
)
SELECT pattern, pattern_length, count(*) AS visits,
    count(*) / (SELECT count(*) FROM visit_facts) AS support
FROM held
WHERE pattern_length > 1
GROUP BY pattern, pattern_length
HAVING 100 * count(*) >= (SELECT count(*) FROM visit_facts)
