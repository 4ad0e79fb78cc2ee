SELECT schema_name, table_name, col_name, count(*) AS updates,
    count(*) FILTER (changed) AS changes,
    count(*) FILTER (changed AND col_value IS NULL) AS cleared,
    changes / updates AS change_rate
FROM change_column_audit
SEMI JOIN (SELECT * FROM delivered_entries WHERE NOT redelivered) USING (batch_id, entry_index)
WHERE event_type = 'update' AND image = 'after'
GROUP BY schema_name, table_name, col_name
