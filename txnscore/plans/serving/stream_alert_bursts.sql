WITH gaps AS (
    SELECT
        *,
        epoch_us(logged_at)
        - lag(epoch_us(logged_at)) OVER (PARTITION BY name_dest ORDER BY logged_at) AS gap_us
    FROM ({{live_message_scores}})
    WHERE alert
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap_us > 3600e6) OVER (PARTITION BY name_dest ORDER BY logged_at)
            AS burst_no
    FROM gaps
)
SELECT
    name_dest,
    min(logged_at) AS first_at,
    max(logged_at) AS last_at,
    count(*) AS alert_count,
    sum(amount) AS alert_amount,
    max(fraud_probability) AS max_probability
FROM numbered
GROUP BY name_dest, burst_no
