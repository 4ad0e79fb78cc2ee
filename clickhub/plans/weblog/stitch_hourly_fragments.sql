SELECT guid,
    floor(epoch(ts) / 3600)::BIGINT AS chunk,
    min(time_local) AS first_time,
    max(time_local) AS last_time,
    count(*) AS views,
    min(visit_step) > 1 AS continues,
    intime,
    (min(visit_step) - 1)::BIGINT AS step_offset,
    last(coalesce(dwell_ms, 60000) ORDER BY visit_step) AS last_staylong
FROM sessionized_views
GROUP BY guid, intime, chunk
