SELECT msg_id, logged_at, step, txn_type, amount, fraud_prediction, fraud_probability
FROM ({{live_message_scores}})
QUALIFY row_number() OVER (
    PARTITION BY
        step, txn_type, amount, name_orig, old_balance_orig, new_balance_orig,
        name_dest, old_balance_dest, new_balance_dest, is_flagged_fraud
    ORDER BY logged_at, msg_id
) = 1
