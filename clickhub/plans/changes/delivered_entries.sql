-- Every entry with a tidy header, and whether its position was delivered before.
SELECT * REPLACE (
        coalesce(schema_name, '') AS schema_name,
        coalesce(table_name, '') AS table_name,
        lower(coalesce(event_type, '')) AS event_type
    ),
    entry_type IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND') AS is_marker,
    translate(
        concat(schema_name, '.', table_name),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS folded_name,
    regexp_full_match(folded_name, 'shop\..*|test\.user') AS is_subscribed,
    row_number() OVER (PARTITION BY logfile_name, logfile_offset ORDER BY batch_id, entry_index) > 1
        AS redelivered
FROM change_entries
