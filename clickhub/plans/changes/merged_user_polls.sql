-- What the payload of each of the user table's per-poll digests has to decode to.
WITH kept AS (
    SELECT * FROM changed_rows WHERE folded_name = 'test.user'
), last_cells AS (
    SELECT batch_id, cell.col_name AS col_name,
        last(coalesce(cell.col_value, '') ORDER BY entry_index, row_index) AS col_value
    FROM (SELECT *, unnest(cols) AS cell FROM kept)
    GROUP BY batch_id, cell.col_name
), merged AS (
    SELECT batch_id, list({col_name: col_name, col_value: col_value} ORDER BY col_name) AS cols
    FROM last_cells
    GROUP BY batch_id
)
SELECT batch_id, logfile_name, logfile_offset, execute_time, schema_name, table_name, event_type,
    coalesce(merged.cols, []) AS cols
FROM kept LEFT JOIN merged USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY entry_index DESC) = 1
