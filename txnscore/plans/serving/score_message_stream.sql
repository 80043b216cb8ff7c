SELECT txn_type, amount, fraud_prediction, fraud_probability FROM ({{live_message_scores}})
