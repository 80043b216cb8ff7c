SELECT
    row_id,
    round(abs(new_balance_orig - old_balance_orig) - abs(amount), 2) AS orig_gap,
    round(abs(new_balance_dest - old_balance_dest) - abs(amount), 2) AS dest_gap,
    (old_balance_orig > 0)::INTEGER + (new_balance_orig = 0)::INTEGER = 2 AS orig_emptied,
    (old_balance_dest = 0)::INTEGER + (new_balance_dest = 0)::INTEGER + (amount <> 0)::INTEGER = 3
        AS dest_unreported
FROM (
    SELECT
        row_id,
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(old_balance_orig), NULL, old_balance_orig) AS old_balance_orig,
        if(isnan(new_balance_orig), NULL, new_balance_orig) AS new_balance_orig,
        if(isnan(old_balance_dest), NULL, old_balance_dest) AS old_balance_dest,
        if(isnan(new_balance_dest), NULL, new_balance_dest) AS new_balance_dest
    FROM txn_history
)
