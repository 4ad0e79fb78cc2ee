WITH linked AS (
    SELECT *,
        lag(event_type) OVER source_row AS last_event,
        lag(cols) OVER source_row AS last_cols,
        lag(logfile_name) OVER source_row AS previous_logfile_name,
        lag(logfile_offset) OVER source_row AS previous_logfile_offset
    FROM keyed_changes
    WINDOW source_row AS (PARTITION BY schema_name, table_name, row_id ORDER BY log_no)
), claims AS (
    SELECT log_no, stored,
        list_filter(before_cols, lambda claim: claim.col_name = stored.col_name)[-1] AS claimed
    FROM (SELECT *, unnest(last_cols) AS stored FROM linked)
    WHERE event_type <> 'insert' AND last_event <> 'delete'
), mismatches AS (
    SELECT log_no, string_agg(stored.col_name, ',' ORDER BY stored.col_name) AS mismatched
    FROM claims
    WHERE claimed.col_name IS NOT NULL AND claimed.col_value IS DISTINCT FROM stored.col_value
    GROUP BY log_no
)
SELECT schema_name, table_name, row_id, logfile_name, logfile_offset, row_index,
    CASE WHEN event_type = 'insert' AND last_event <> 'delete' THEN 'insert_over_live'
        WHEN event_type <> 'insert' AND last_event = 'delete' THEN 'change_after_delete'
        WHEN mismatched IS NOT NULL THEN 'image_mismatch' END AS problem,
    mismatched, previous_logfile_name, previous_logfile_offset
FROM linked LEFT JOIN mismatches USING (log_no)
WHERE problem IS NOT NULL
