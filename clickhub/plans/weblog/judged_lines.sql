-- Every parsed line with what becomes of it.
SELECT *,
    coalesce(
        reject_reason,
        CASE WHEN request IN (SELECT request FROM excluded_pages) THEN 'excluded' ELSE 'clean' END
    ) AS outcome
FROM parsed_lines
