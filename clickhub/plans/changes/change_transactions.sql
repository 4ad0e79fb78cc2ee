WITH stretches AS (
    SELECT *,
        count(*) FILTER (is_marker) OVER (PARTITION BY logfile_name ORDER BY logfile_offset)
            AS stretch
    FROM delivered_entries
    WHERE NOT redelivered
), openings AS (
    SELECT logfile_name, stretch, logfile_offset AS begin_offset, execute_time,
        lead(CASE WHEN entry_type = 'TRANSACTIONEND' THEN logfile_offset END)
            OVER (PARTITION BY logfile_name ORDER BY logfile_offset) AS end_offset
    FROM stretches
    WHERE is_marker
    QUALIFY entry_type = 'TRANSACTIONBEGIN'
), members AS (
    SELECT logfile_name, stretch, batch_id, len(row_images) AS images,
        [schema_name, table_name] AS source_table
    FROM stretches
    WHERE NOT is_marker
)
SELECT logfile_name, begin_offset, end_offset, execute_time,
    end_offset IS NOT NULL AS complete,
    count(batch_id) AS entries,
    coalesce(sum(images), 0)::BIGINT AS changed_rows,
    count(DISTINCT source_table) AS tables_touched,
    count(DISTINCT batch_id) AS batches
FROM openings LEFT JOIN members USING (logfile_name, stretch)
GROUP BY logfile_name, begin_offset, end_offset, execute_time
