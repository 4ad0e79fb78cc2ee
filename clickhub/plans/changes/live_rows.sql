-- Each source row's last keyed change, unless that is a delete.
SELECT *, count(*) OVER source_row AS changes
FROM keyed_changes
WINDOW source_row AS (PARTITION BY schema_name, table_name, row_id)
QUALIFY log_no = max(log_no) OVER source_row AND event_type <> 'delete'
