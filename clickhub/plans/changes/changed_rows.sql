-- One row per element of an entry's images, or one for an entry without any.
WITH exploded AS (
    SELECT *, unnest(range(greatest(len(row_images), 1)))::INTEGER AS row_index
    FROM delivered_entries
    WHERE NOT is_marker
), images AS (
    SELECT * EXCLUDE (row_images),
        row_images[row_index + 1].before_cols AS before_cols,
        row_images[row_index + 1].after_cols AS after_cols,
        CASE WHEN event_type IN ('insert', 'update') THEN after_cols
            WHEN event_type = 'delete' THEN before_cols END AS image
    FROM exploded
), last_cells AS (
    SELECT batch_id, entry_index, row_index, arg_max(cell, place) AS cell
    FROM (SELECT *, unnest(image) AS cell, generate_subscripts(image, 1) AS place FROM images)
    WHERE cell.col_name IS NOT NULL
    GROUP BY batch_id, entry_index, row_index, cell.col_name
), tidy AS (
    SELECT batch_id, entry_index, row_index, list(cell ORDER BY cell.col_name) AS cols
    FROM last_cells
    GROUP BY batch_id, entry_index, row_index
)
SELECT * EXCLUDE (image) REPLACE (coalesce(cols, []) AS cols)
FROM images LEFT JOIN tidy USING (batch_id, entry_index, row_index)
