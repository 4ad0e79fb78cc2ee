SELECT schema_name, table_name, row_id, cols, logfile_name, logfile_offset, execute_time, changes
FROM live_rows
