SELECT *, 'kept' AS outcome, NULL::BIGINT AS save_id
FROM user_accounts ANTI JOIN user_saves USING (id)
UNION ALL
SELECT id, username, password_hash, nickname, 'replaced', save_id
FROM user_saves SEMI JOIN user_accounts USING (id)
QUALIFY save_id = max(save_id) OVER (PARTITION BY id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM user_accounts) + row_number() OVER (ORDER BY save_id),
    username, password_hash, nickname, 'inserted', save_id
FROM user_saves ANTI JOIN user_accounts USING (id)
