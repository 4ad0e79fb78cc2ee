-- First deliveries of inserts, updates and deletes of rows with an id, numbered in log order.
SELECT *,
    map_from_entries(cols) AS cell,
    cell['id'] AS row_id,
    [schema_name, table_name] AS source_table,
    CASE WHEN regexp_full_match(cell['amount_cents'], '[0-9]{1,12}')
        THEN cell['amount_cents']::BIGINT END AS amount,
    row_number() OVER (ORDER BY logfile_name, logfile_offset, row_index) AS log_no
FROM changed_rows
WHERE NOT redelivered AND map_from_entries(cols)['id'] IS NOT NULL
