SELECT
    msg_id, step, txn_type, amount, name_orig, old_balance_orig, new_balance_orig,
    name_dest, old_balance_dest, new_balance_dest, is_flagged_fraud
FROM ({{messages}})
