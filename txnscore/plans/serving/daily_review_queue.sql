SELECT
    log_date,
    row_number() OVER (
        PARTITION BY log_date ORDER BY round(fraud_probability * amount, 4) DESC, msg_id
    )::INTEGER AS queue_pos,
    msg_id,
    name_orig,
    name_dest,
    amount,
    fraud_probability,
    fraud_probability * amount AS expected_loss
FROM ({{live_message_scores}})
WHERE alert
QUALIFY queue_pos <= 100
