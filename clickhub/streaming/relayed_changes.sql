-- What the relay's messages have to say, whatever their encoding.
SELECT logfile_name, logfile_offset, execute_time, schema_name, table_name, event_type, cols
FROM changed_rows
WHERE is_subscribed
