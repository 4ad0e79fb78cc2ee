-- The snapshot's rows, then every change of a user with a numeric id.
SELECT *, 'snapshot' AS event_type, 0 AS log_no, NULL::BIGINT AS execute_time FROM user_accounts
UNION ALL
SELECT TRY_CAST(row_id AS BIGINT), cell['username'], cell['password_hash'], cell['nickname'],
    event_type, log_no, execute_time
FROM keyed_changes
WHERE source_table = ['test', 'user'] AND regexp_full_match(row_id, '[0-9]{1,18}')
