SELECT batch_id, entry_index, row_index, logfile_name, logfile_offset, execute_time,
    schema_name, table_name, event_type, cols, redelivered
FROM changed_rows
