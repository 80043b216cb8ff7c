SELECT
    msg_id,
    logged_at,
    txn_type,
    amount,
    name_orig,
    name_dest,
    fraud_probability,
    (SELECT count(*) FROM txn_history WHERE name_dest = scored.name_dest) AS receiver_rows,
    (SELECT count(*) FROM txn_history WHERE name_dest = scored.name_dest AND is_fraud = 1)
        AS receiver_frauds
FROM ({{live_message_scores}}) AS scored
WHERE alert
