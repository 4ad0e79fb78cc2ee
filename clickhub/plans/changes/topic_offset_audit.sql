SELECT topic, topic_partition,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(DISTINCT topic_offset) AS messages,
    count(*) - messages AS rereads,
    last_offset - first_offset + 1 - messages AS missing,
    count(*) FILTER (step > 1) AS gaps,
    greatest(max(step) - 1, 0) AS longest_gap
FROM (
    SELECT *, topic_offset - lag(topic_offset) OVER in_order AS step
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY topic, topic_partition ORDER BY topic_offset)
)
GROUP BY topic, topic_partition
