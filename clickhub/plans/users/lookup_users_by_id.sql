SELECT account.*, count(DISTINCT lookup_id) AS lookups
FROM user_accounts AS account JOIN user_lookups USING (id)
WHERE lookup_kind = 'id'
GROUP BY ALL
