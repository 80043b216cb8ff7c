WITH decoded AS ({{messages}}),
inputs AS (SELECT msg_id AS id, 'live' AS model_name, * FROM decoded WHERE scorable)
SELECT
    msg_id,
    topic_partition,
    topic_offset,
    CASE
        WHEN coalesce(txn_type, name_orig, name_dest) IS NULL
            AND coalesce(step, amount, old_balance_orig, new_balance_orig, old_balance_dest,
                         new_balance_dest, is_flagged_fraud) IS NULL
            THEN 'unreadable'
        WHEN from_to IS NULL THEN 'unknown_party'
        WHEN NOT complete THEN 'missing_number'
        ELSE 'scored'
    END AS outcome,
    fraud_probability,
    if(scorable, NULL, octet_length(payload))::INTEGER AS quarantined_bytes
FROM decoded LEFT JOIN (SELECT msg_id, fraud_probability FROM ({{forest_scores}})) USING (msg_id)
