WITH past AS (
    SELECT round(fraud_probability, 6) AS p, fraud_prediction
    FROM ({{live_history_scores}})
    WHERE from_to IS NOT NULL
),
present AS (SELECT *, round(fraud_probability, 6) AS p FROM ({{live_message_scores}})),
days AS (
    SELECT
        log_date,
        count(*) AS message_count,
        avg(fraud_prediction) AS alert_rate,
        avg(fraud_probability) AS mean_probability,
        (SELECT avg(fraud_prediction) FROM past) AS history_alert_rate
    FROM present
    GROUP BY log_date
),
weights AS (
    SELECT log_date, p, 1 / message_count AS weight FROM present JOIN days USING (log_date)
    UNION ALL
    SELECT log_date, p, -1 / (SELECT count(*) FROM past) FROM past, days
),
gaps AS (SELECT log_date, sum(weight) OVER (PARTITION BY log_date ORDER BY p) AS gap FROM weights)
SELECT days.*, max(if(history_alert_rate IS NULL, NULL, abs(gap))) AS max_gap
FROM days JOIN gaps USING (log_date)
GROUP BY ALL
