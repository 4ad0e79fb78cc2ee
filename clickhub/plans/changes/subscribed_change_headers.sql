SELECT batch_id, entry_index, logfile_name, logfile_offset, execute_time,
    schema_name, table_name, event_type
FROM delivered_entries
WHERE is_subscribed AND NOT is_marker
