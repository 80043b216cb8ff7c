SELECT
    flagged,
    alerted,
    count(row_id) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount,
    fraud_rows / nullif(sum(fraud_rows) OVER (), 0) AS share_of_frauds
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) AS cells(flagged, alerted)
LEFT JOIN ({{live_history_scores}})
    ON usable AND alerted = alert AND flagged = coalesce(is_flagged_fraud = 1, false)
GROUP BY flagged, alerted
