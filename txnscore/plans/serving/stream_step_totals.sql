SELECT
    step,
    txn_type,
    count(*) AS message_count,
    count(*) FILTER (alert) AS alert_count,
    coalesce(sum(amount) FILTER (alert), 0) AS alert_amount,
    avg(fraud_probability) AS mean_probability
FROM ({{live_message_scores}})
GROUP BY step, txn_type
