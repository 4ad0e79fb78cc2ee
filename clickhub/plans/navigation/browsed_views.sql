-- The views of pages other than assets, each with the visit's next such page.
SELECT guid, session, intime, seq, visit_step, request, page,
    lead(page) OVER (PARTITION BY session ORDER BY visit_step) AS next_page
FROM sessionized_views
WHERE NOT starts_with(page, '/static/')
