WITH delays AS (
    SELECT
        *,
        floor((epoch(logged_at) - epoch(TIMESTAMP '2024-03-01')) / 3600)::BIGINT - step AS delay
    FROM ({{messages}})
),
partitions AS (
    SELECT
        log_date,
        topic_partition,
        count(*) AS message_count,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
        min(topic_offset) AS first_offset,
        max(topic_offset) AS last_offset,
        count(*) FILTER (delay > 1) AS late_count,
        max(delay) AS max_delay_hours
    FROM delays
    GROUP BY log_date, topic_partition
)
SELECT *, message_count / sum(message_count) OVER (PARTITION BY log_date) AS share_of_day
FROM partitions
