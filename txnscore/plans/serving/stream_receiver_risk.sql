SELECT
    name_dest,
    count(*) AS message_count,
    count(*) FILTER (alert) AS alert_count,
    coalesce(sum(amount) FILTER (alert), 0) AS alert_amount,
    max(fraud_probability) AS max_probability,
    min(logged_at) FILTER (alert) AS first_alert_at,
    last(msg_id ORDER BY logged_at, msg_id) AS last_msg_id,
    last(fraud_probability ORDER BY logged_at, msg_id) AS last_probability
FROM ({{live_message_scores}})
GROUP BY name_dest
