WITH scored AS ({{all_history_scores}})
SELECT
    row_id,
    live.txn_type,
    live.amount,
    live.is_fraud,
    live.fraud_probability AS live_probability,
    candidate.fraud_probability AS candidate_probability,
    if(live.is_fraud = 1,
       if(live.alert, 'newly_missed', 'newly_caught'),
       if(live.alert, 'cleared_false_alert', 'new_false_alert')) AS outcome
FROM scored AS live JOIN scored AS candidate USING (row_id)
WHERE live.model_name = 'live' AND candidate.model_name = 'candidate'
    AND live.alert <> candidate.alert
