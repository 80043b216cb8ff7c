SELECT
    row_id,
    txn_history.is_fraud,
    fraud_probability AS batch_probability,
    if(from_to IS NULL, NULL, fraud_probability) AS stream_probability,
    CASE WHEN from_to IS NOT NULL THEN 'both' WHEN complete THEN 'batch_only' ELSE 'neither' END
        AS scored_by
FROM txn_history LEFT JOIN ({{live_history_scores}}) USING (row_id)
