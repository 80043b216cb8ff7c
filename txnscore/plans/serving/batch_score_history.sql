SELECT row_id, day_no, txn_type, amount, fraud_prediction, fraud_probability
FROM ({{live_history_scores}})
