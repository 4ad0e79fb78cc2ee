WITH sides AS (
    SELECT *, 'before' AS image, before_cols AS cells, after_cols AS others
    FROM changed_rows WHERE event_type IN ('update', 'delete')
    UNION ALL
    SELECT *, 'after', after_cols, before_cols
    FROM changed_rows WHERE event_type IN ('update', 'insert')
)
SELECT batch_id, entry_index, row_index, image, (place - 1)::INTEGER AS col_index,
    logfile_name, logfile_offset, execute_time, schema_name, table_name, event_type,
    cell.col_name AS col_name, cell.col_value AS col_value,
    event_type <> 'update' OR coalesce(len(list_filter(others, lambda other:
        other.col_name IS NOT DISTINCT FROM cell.col_name
        AND other.col_value IS NOT DISTINCT FROM cell.col_value
    )), 0) = 0 AS changed
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM sides)
