WITH scored AS ({{rival_message_scores}})
SELECT
    live.log_date,
    live.txn_type,
    count(*) AS message_count,
    count(*) FILTER (live.alert AND candidate.alert) AS both_alert,
    count(*) FILTER (live.alert AND NOT candidate.alert) AS live_only,
    count(*) FILTER (candidate.alert AND NOT live.alert) AS candidate_only,
    avg(abs(live.fraud_probability - candidate.fraud_probability)) AS mean_abs_gap
FROM scored AS live JOIN scored AS candidate USING (msg_id)
WHERE live.model_name = 'live' AND candidate.model_name = 'candidate'
GROUP BY ALL
