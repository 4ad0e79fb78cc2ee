WITH levels AS (
    SELECT row_id AS stock_id, epoch_ms(execute_time)::DATE AS change_day, log_no,
        CASE WHEN event_type = 'delete' THEN 0
            WHEN regexp_full_match(cell['quantity'], '[+-]?[0-9]+')
            THEN TRY_CAST(cell['quantity'] AS INTEGER)::BIGINT END AS level,
        [c.col_value FOR c IN before_cols IF c.col_name = 'quantity'][-1] AS before_text,
        CASE WHEN event_type != 'insert' AND regexp_full_match(before_text, '[+-]?[0-9]+')
            THEN TRY_CAST(before_text AS INTEGER)::BIGINT END AS imaged_before
    FROM keyed_changes
    WHERE source_table = ['shop', 'stock'] AND level IS NOT NULL
), steps AS (
    SELECT *,
        coalesce(lag(level) OVER (PARTITION BY stock_id ORDER BY log_no), imaged_before) AS earlier,
        level - earlier AS step
    FROM levels
)
SELECT stock_id, change_day, count(*) AS changes, first(earlier ORDER BY log_no) AS opening,
    min(least(level, earlier)) AS lowest, max(greatest(level, earlier)) AS highest,
    arg_max(level, log_no) AS closing,
    sum(greatest(step, 0))::BIGINT AS units_in, sum(greatest(-step, 0))::BIGINT AS units_out
FROM steps
GROUP BY stock_id, change_day
