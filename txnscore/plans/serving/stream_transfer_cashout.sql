WITH scored AS ({{live_message_scores}})
SELECT
    transfer.msg_id AS transfer_msg_id,
    cashout.msg_id AS cashout_msg_id,
    transfer.name_dest AS account_name,
    transfer.amount,
    transfer.fraud_probability AS transfer_probability,
    cashout.fraud_probability AS cashout_probability
FROM scored AS transfer
JOIN scored AS cashout
    ON cashout.name_orig = transfer.name_dest
    AND cashout.amount = transfer.amount
    AND cashout.logged_at BETWEEN transfer.logged_at AND transfer.logged_at + INTERVAL 6 HOURS
WHERE transfer.txn_type = 'TRANSFER' AND cashout.txn_type = 'CASH_OUT'
