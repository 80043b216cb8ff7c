WITH delays AS (SELECT unnest([1, 6, 24, 72, 168, 720, NULL]) AS delay_hours),
judged AS (
    SELECT
        log_date,
        delay_hours,
        alert,
        first(l.is_fraud ORDER BY l.confirmed_at DESC, l.is_fraud DESC) AS verdict
    FROM ({{live_message_scores}}) m CROSS JOIN delays
    LEFT JOIN message_labels l
        ON l.msg_id = m.msg_id AND l.is_fraud IN (0, 1)
        AND coalesce(l.confirmed_at <= m.logged_at + to_hours(delay_hours), true)
    GROUP BY m.msg_id, log_date, delay_hours, alert
)
SELECT
    log_date,
    delay_hours,
    count(*) AS message_count,
    count(*) - count(verdict) AS unlabelled_count,
    count(*) FILTER (alert AND verdict = 1) AS tp,
    count(*) FILTER (alert AND verdict = 0) AS fp,
    count(*) FILTER (NOT alert AND verdict = 0) AS tn,
    count(*) FILTER (NOT alert AND verdict = 1) AS fn,
    tp / nullif(tp + fp, 0) AS fraud_precision,
    tp / nullif(tp + fn, 0) AS fraud_recall
FROM judged
GROUP BY log_date, delay_hours
