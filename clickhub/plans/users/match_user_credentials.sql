SELECT account.id, username, nickname,
    count(DISTINCT lookup_id) AS lookups, min(lookup_id) AS first_lookup_id
FROM user_accounts AS account JOIN user_lookups USING (username, password_hash)
WHERE lookup_kind = 'credentials'
GROUP BY ALL
