WITH attempts AS (
    SELECT DISTINCT lookup_id, username, requested_at,
        NOT EXISTS (
            SELECT 1 FROM user_accounts AS account
            WHERE account.username = lookup.username
                AND account.password_hash = lookup.password_hash
        ) AS failed
    FROM user_lookups AS lookup
    WHERE lookup_kind = 'credentials' AND username IS NOT NULL
)
SELECT lookup_id, username,
    lag(lookup_id, 2) OVER in_order AS first_lookup_id,
    epoch_ms(date_trunc('millisecond', requested_at)) AS alerted_at,
    coalesce(username IN (SELECT username FROM user_accounts), false) AS known_user
FROM attempts
WINDOW in_order AS (PARTITION BY username ORDER BY requested_at, lookup_id)
QUALIFY failed AND lag(failed) OVER in_order AND lag(failed, 2) OVER in_order
    AND requested_at <= lag(requested_at, 2) OVER in_order + INTERVAL 60 SECOND
